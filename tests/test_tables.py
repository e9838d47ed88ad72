"""Queries over the shipped table folders against their reference SQL, and laws."""

import pytest
from pyspark.sql import functions as F

import oracle
from lexiframe.plans import catalog, catalog_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(catalog_sql) if n.endswith("_SQL"))
ORDERED = {"word_frequency", "rank_by_count", "sort_by_key", "word_frequency_no_stopwords", "top_words", "inverted_index",
           "inverted_index_no_stopwords", "cogroup_join", "title_word_frequency"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    actual = oracle.spark_rows(getattr(catalog, name)(spark, base))
    expected = oracle.duckdb_rows(base, getattr(catalog_sql, name.upper() + "_SQL"))
    assert oracle.diff(expected, actual) == ""
    if name in ORDERED:
        assert actual == expected


def _n(df):
    return df.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    raw = catalog.tokenize_raw(spark, base)
    assert catalog.total_word_count(spark, base).first()["n_words"] == _n(raw)
    tokens = catalog.tokenize_normalized(spark, base)
    n_tokens = _n(tokens)
    freq = catalog.word_frequency(spark, base)
    assert freq.agg(F.sum("n")).first()[0] == n_tokens
    tf = catalog.term_frequency(spark, base)
    by_word = tf.groupBy("word").agg(F.sum("tf").alias("n"))
    assert by_word.exceptAll(freq).count() == 0 and freq.exceptAll(by_word).count() == 0
    kept = catalog.remove_stopwords(spark, base)
    hits = catalog.stopword_hits(spark, base).agg(F.sum("n_removed")).first()[0]
    assert n_tokens - _n(kept) == hits
    per_doc = catalog.tokens_per_document(spark, base).agg(F.sum("n_tokens"), F.sum("n_lines")).first()
    assert per_doc[0] == n_tokens
    assert per_doc[1] == _n(catalog.read_documents_normalized(spark, base))
    raw_bad = catalog.malformed_document_lines(spark, base).where("mode = 'raw'").count()
    assert _n(catalog.read_documents(spark, base)) == _n(catalog.plot_lines(spark, base)) - raw_bad
    df = catalog.document_frequency(spark, base)
    pairs = catalog.build_postings(spark, base).select("word", F.size("postings").alias("n_docs"))
    assert df.exceptAll(pairs).count() == 0
    cg = catalog.cogroup(spark, base).agg(F.sum(F.size("left")), F.sum(F.size("right"))).first()
    assert cg[0] == _n(catalog.read_movie_titles(spark, base))
    assert cg[1] == _n(catalog.read_character_actors(spark, base))


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    from lexiframe.functions import text as tx
    from lexiframe.operators import counting, tokenize
    from lexiframe.sources import documents
    from lexiframe.sources.lines import read_lines

    path = catalog.table_path(f"{data_dir}/sf0.01", "plot_lines")
    results = []
    for n in (1, 3, 16):
        lines = read_lines(spark, path, min_partitions=n).repartition(n)
        docs = documents.read_documents(lines, tx.NORMALIZED, "drop")
        results.append(sorted(counting.term_frequency(tokenize.tokenize_normalized(docs)).collect()))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_error_bounds(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = {r["word"]: r["n"] for r in catalog.word_frequency(spark, base).collect()}
    total = sum(exact.values())
    vocab = catalog.approx_vocabulary_size(spark, base).first()["n_distinct"]
    assert abs(vocab - len(exact)) <= 0.05 * len(exact)
    est = {r["word"]: r["n_estimate"] for r in catalog.approx_word_counts(spark, base).collect()}
    assert set(est) == set(exact)
    close = sum(1 for w, n in exact.items() if 0 <= est[w] and abs(est[w] - n) <= 0.001 * total)
    assert close >= 0.99 * len(exact)
    frequent = {r["word"]: r["n_estimate"] for r in catalog.approx_frequent_words(spark, base).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in frequent
        if n < 0.005 * total:
            assert w not in frequent
    for w, n in frequent.items():
        assert abs(n - exact[w]) <= 0.005 * total


def test_plans_stay_in_the_jvm_and_prune_columns(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for name in ("word_frequency", "inverted_index", "cogroup_join", "total_word_count", "remove_stopwords"):
        plan = getattr(catalog, name)(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    plan = catalog.word_frequency(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    plan = catalog.remove_stopwords(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
