"""Small hand-checked cases: every operator on a few lines built here.

The movie titles, actor names and plot lines below are made up for the
tests, including the deliberately broken line heads.
"""

import pytest
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.operators import cogroup as cg
from lexiframe.operators import counting, postings, quality, ranking, tokenize
from lexiframe.sources import documents, stopwords, tsv

DOCUMENTS = [
    "10\tThe cat sat. The cat-dog ran, fast!",
    "9\tA dog's life; the END.",
    "200\t",
    "9\tdog  dog",
    "7\t... --- ,",
]
STOPWORDS = ["the", "A", "cat ", "", "the"]
MOVIES = [
    "10\tm10\tAlpha, Part 2\t1999",
    '9\tm9\t"Beta\t2001',
    "30\tm30\tNo Cast\t2005",
]
CHARACTERS = [
    "10\t\t\t\t\t\t\t\tZoe Park\tx",
    "10\t\t\t\t\t\t\t\tAnn Lee\tx",
    "10\t\t\t\t\t\t\t\tAnn Lee\tx",
    "9\t\t\t\t\t\t\t\t\tx",
    "9\t\t\t\t\t\t\t\tBo Chen\tx",
    "007\t\t\t\t\t\t\t\tOrphan\tx",
]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def docs_normalized(make_lines):
    return documents.read_documents(make_lines(DOCUMENTS), tx.NORMALIZED, "drop")


@pytest.fixture()
def stop(make_lines):
    return stopwords.read_stopwords(make_lines(STOPWORDS, "stop_words/stop.txt"))


def test_total_word_count(make_lines):
    docs = documents.read_documents(make_lines(DOCUMENTS), tx.RAW, "drop")
    assert rows(counting.total_word_count(docs)) == [(17,)]
    assert rows(counting.count_tokens(tokenize.tokenize_raw(docs))) == [(17,)]


def test_total_word_count_empty(make_lines):
    docs = documents.read_documents(make_lines(["200\t"]), tx.RAW, "drop")
    assert rows(counting.total_word_count(docs)) == [(0,)]
    none = documents.read_documents(make_lines([]), tx.RAW, "drop")
    assert rows(counting.total_word_count(none)) == [(0,)]


def test_word_frequency(docs_normalized):
    ranked = ranking.rank_by_count(counting.count_by_word(tokenize.tokenize_normalized(docs_normalized)))
    assert rows(ranked) == [
        ("dog", 3), ("the", 3), ("cat", 2), ("a", 1), ("dog's", 1),
        ("end", 1), ("fast!", 1), ("life;", 1), ("ran", 1), ("sat", 1),
    ]


def test_word_frequency_no_stopwords(docs_normalized, stop):
    kept = tokenize.remove_stopwords(tokenize.tokenize_normalized(docs_normalized), stop)
    assert kept.columns == ["doc_id", "word"]
    assert rows(ranking.rank_by_count(counting.count_by_word(kept))) == [
        ("dog", 3), ("cat", 2), ("a", 1), ("dog's", 1),
        ("end", 1), ("fast!", 1), ("life;", 1), ("ran", 1), ("sat", 1),
    ]


def test_inverted_index(docs_normalized):
    tf = counting.term_frequency(tokenize.tokenize_normalized(docs_normalized))
    index = ranking.sort_by_key(postings.inverted_index(tf), "word")
    assert rows(index) == [
        ("a", "9,1"), ("cat", "10,2"), ("dog", "9,2 10,1"), ("dog's", "9,1"),
        ("end", "9,1"), ("fast!", "10,1"), ("life;", "9,1"), ("ran", "10,1"),
        ("sat", "10,1"), ("the", "9,1 10,2"),
    ]
    typed = {r["word"]: [tuple(p) for p in r["postings"]] for r in postings.build_postings(tf).collect()}
    assert typed["dog"] == [(9, 2), (10, 1)]


def test_cogroup_join(make_lines):
    titles = tsv.read_movie_titles(make_lines(MOVIES, "movies.tsv"))
    actors = tsv.read_character_actors(make_lines(CHARACTERS, "characters.tsv"))
    joined = ranking.sort_by_key(cg.cogroup_join(titles, actors), "key")
    assert rows(joined) == [
        ("007", "Orphan"),
        ("10", "Alpha, Part 2,Ann Lee,Ann Lee,Zoe Park"),
        ("30", "No Cast"),
        ("9", '"Beta,,Bo Chen'),
    ]
    lists = {r["key"]: (r["left"], r["right"]) for r in cg.cogroup(titles, actors).collect()}
    assert lists["30"] == (["No Cast"], [])
    assert lists["007"] == ([], ["Orphan"])
    assert lists["10"] == (["Alpha, Part 2"], ["Ann Lee", "Ann Lee", "Zoe Park"])


def test_concat_by_key_keeps_empty_values(make_lines):
    tagged = cg.tagged_union(
        tsv.read_movie_titles(make_lines(MOVIES, "m")), tsv.read_character_actors(make_lines(CHARACTERS, "c"))
    )
    out = dict(rows(cg.concat_by_key(tagged)))
    assert out["9"] == '"Beta,,Bo Chen'


def test_orphan_join_keys(make_lines):
    titles = tsv.read_movie_titles(make_lines(MOVIES, "m"))
    actors = tsv.read_character_actors(make_lines(CHARACTERS, "c"))
    assert sorted(rows(cg.orphan_join_keys(titles, actors))) == [("007", "character", 1), ("30", "movie", 1)]


@pytest.mark.parametrize(
    "line, raw, normalized",
    [
        ("-5 x", (-5, "x"), (5, "x")),
        ("12.5 x", None, (12, "5 x")),
        ("12,x", None, (12, "x")),
        ("+7 x", (7, "x"), (7, "x")),
        ("007 x", (7, "x"), (7, "x")),
        ("   8 x", (8, "x"), (8, "x")),
        ("", None, None),
        ("   ", None, None),
        ("abc x", None, None),
        ("3000000000 x", (3000000000, "x"), (3000000000, "x")),
        ("99999999999999999999 x", None, None),
        ("\ufeff12\tx", None, None),
        ("#12\tx", None, None),
        ("id:12\tx", None, None),
        ("N/A\tx", None, None),
        ("12\u00a0x y", None, None),
        ("12\t\tx", (12, "\tx"), (12, "\tx")),
        ("12", (12, ""), (12, "")),
        ("-9223372036854775808\tx", (-9223372036854775808, "x"), None),
    ],
)
def test_document_ids(make_lines, line, raw, normalized):
    lines = make_lines([line])
    got_raw = rows(documents.read_documents(lines, tx.RAW, "drop"))
    got_norm = rows(documents.read_documents(lines, tx.NORMALIZED, "drop"))
    assert got_raw == ([raw] if raw else [])
    assert got_norm == ([normalized] if normalized else [])
    bad = {r["mode"] for r in documents.malformed_document_lines(lines).collect()}
    assert bad == ({"raw"} if raw is None else set()) | ({"normalized"} if normalized is None else set())


def test_malformed_line_fails_unless_dropped(make_lines):
    lines = make_lines(["abc x", "1 y"])
    with pytest.raises(Exception, match="malformed document line"):
        documents.read_documents(lines, tx.RAW).collect()
    assert rows(documents.read_documents(lines, tx.RAW, "drop")) == [(1, "y")]


def test_tsv_fields(make_lines):
    lines = make_lines(["1\ta", "2\ta\t", "3\ta\tb\tc\td"])
    assert rows(tsv.read_tsv_fields(lines, 0, 2, "drop")) == [("2", ""), ("3", "b")]
    with pytest.raises(Exception, match="fewer than 3 fields"):
        tsv.read_tsv_fields(lines, 0, 2).collect()
    short = tsv.short_tsv_lines(lines, 3, "movie").collect()
    assert [(r["source"], r["byte_offset"], r["n_fields"]) for r in short] == [("movie", 0, 2)]


def test_tokenizer_characters(make_lines):
    docs = documents.read_documents(
        make_lines(["1\ta\u000bb c\u00a0d e\u2014f g\u200bh i\fj"]), tx.RAW, "drop"
    )
    assert [r["word"] for r in tokenize.tokenize_raw(docs).collect()] == [
        "a\u000bb", "c\u00a0d", "e\u2014f", "g\u200bh", "i", "j",
    ]


def test_lower_case_each_token(make_lines):
    docs = documents.read_documents(make_lines(["1\tÉTÉ ΑΣ.Β ΑΣΤΕΡΑΣ's İx"]), tx.NORMALIZED, "drop")
    words = [r["word"] for r in tokenize.tokenize_normalized(docs).collect()]
    assert words == ["été", "ας", "β", "αστερασ's", "i̇x"]


def test_decomposed_accents_differ(make_lines):
    docs = documents.read_documents(make_lines(["1\tcaf\u00e9 cafe\u0301"]), tx.NORMALIZED, "drop")
    counts = dict(rows(counting.count_by_word(tokenize.tokenize_normalized(docs))))
    assert counts == {"caf\u00e9": 1, "cafe\u0301": 1}


def test_stopwords_verbatim(stop):
    assert sorted(r["word"] for r in stop.collect()) == ["", "A", "cat ", "the"]


def test_stopword_hits_and_ineffective(docs_normalized, stop):
    hits = dict(rows(quality.stopword_hits(tokenize.tokenize_normalized(docs_normalized), stop)))
    assert hits == {"the": 3, "A": 0, "cat ": 0, "": 0}
    reasons = dict(rows(quality.ineffective_stopwords(stop)))
    assert reasons == {"": "empty", "cat ": "delimiter", "A": "not_lower_case"}


def test_tokens_per_document_and_repeats(make_lines):
    lines = make_lines(DOCUMENTS)
    parsed = documents.parse_documents(lines, tx.NORMALIZED).where(F.col("doc_id").isNotNull())
    per_doc = sorted(rows(counting.tokens_per_document(parsed)))
    assert per_doc == [(7, 1, 0), (9, 2, 7), (10, 1, 8), (200, 1, 0)]
    assert rows(quality.repeated_document_ids(parsed)) == [(9, 2, 1)]


def test_document_frequency(docs_normalized):
    tf = counting.term_frequency(tokenize.tokenize_normalized(docs_normalized))
    df = dict(rows(counting.document_frequency(tf)))
    assert df["dog"] == 2 and df["the"] == 2 and df["cat"] == 1


def test_top_k_ties_settled_by_word(make_lines):
    docs = documents.read_documents(make_lines(["1\tb a c b a c d"]), tx.NORMALIZED, "drop")
    counts = counting.count_by_word(tokenize.tokenize_normalized(docs))
    assert rows(ranking.top_k(counts, 2)) == [("a", 2), ("b", 2)]


def test_explode_postings_round_trip(docs_normalized):
    tf = counting.term_frequency(tokenize.tokenize_normalized(docs_normalized))
    back = postings.explode_postings(postings.build_postings(tf))
    assert sorted((r["word"], r["doc_id"], r["tf"]) for r in back.collect()) == sorted(
        (r["word"], r["doc_id"], r["tf"]) for r in tf.collect()
    )
    dog = [(r["pos"], r["doc_id"]) for r in back.where("word = 'dog'").orderBy("pos").collect()]
    assert dog == [(0, 9), (1, 10)]
