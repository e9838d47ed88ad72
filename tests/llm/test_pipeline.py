"""Each stage of the corpus pipeline on small invented documents, missing and empty texts among them."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n, letters="aeiobcdfglmnrst"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rng():
    return random.Random(9)


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else "aa", "site", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_languages_keep_clear_documents(spark, rng):
    texts = [words(rng, 30, "abcde" if i % 2 else "fghij") for i in range(80)]
    documents = table(spark, [*texts, None, "", "12 !?"], ["aa" if i % 2 else "bb" for i in range(83)])
    kept = corpus_pipeline.identify_languages(spark, documents, "")
    assert ids(kept) == list(range(80)) and kept.columns == documents.columns


def test_boilerplate_goes_and_documents_stay(spark, rng):
    own = [words(rng, 12) for _ in range(40)]
    documents = table(spark, [*(f"{t}\nshared footer" for t in own), "shared footer", None, ""])
    cleaned = {r.doc_id: r for r in corpus_pipeline.drop_boilerplate(spark, documents, "").collect()}
    assert {i: r.text for i, r in cleaned.items()} == {**dict(enumerate(own)), 40: "", 41: None, 42: ""}
    assert all(r.n_chars == len(r.text) for r in cleaned.values() if r.text is not None)


def test_one_document_of_each_group_stays(spark, rng):
    one, two = words(rng, 100), words(rng, 100)
    documents = table(spark, [two, one, one, f"{one} more", f"new {one}", words(rng, 100), None, ""])
    assert ids(corpus_pipeline.drop_near_duplicates(spark, documents, "")) == [0, 1, 5, 6, 7]


def test_benchmark_copies_go(spark, rng, workdir):
    items = [words(rng, 30) for _ in range(3)]
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    edited = items[1].split()
    edited[10] = "changed"
    documents = table(spark, [f"{words(rng, 40)} {items[0]}", " ".join(edited), words(rng, 60), None, ""])
    assert ids(corpus_pipeline.drop_benchmark_copies(spark, documents, workdir)) == [2, 3, 4]


def test_texts_become_pieces(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Some words, ünd 東京", None, ""]
    found = {r.doc_id: list(r.pieces) for r in corpus_pipeline.encode(spark, table(spark, texts), "").collect()}
    assert found == {i: model.encode(t or "") for i, t in enumerate(texts)}


def test_stages_run_one_after_another(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert len(corpus_pipeline.STAGES) == 5 and {"doc_id", "pieces", "n_pieces"} <= {*result.columns} and result.where("n_pieces > 0").count() > 50
