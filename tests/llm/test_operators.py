"""Each operator against a plain reading of its rule, on small tables that hold odd rows too."""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexiframe.llm import decontamination, language_id, licenses, line_dedup, main_text, neighbours, ngram_join, pieces, pii, ranked_search, repeated_text

SCHEMA = "doc_id bigint, text string, lang string, source string, rank int, start int, size int, grams string, node bigint"


def invented(rng, n):
    return " ".join("".join(rng.choices("aeioubcdfglmnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    base, passage = [invented(rng, 80) for _ in range(6)], invented(rng, 60)
    found = [*base, base[0], base[0].upper(), base[1] + " one more word", "x " + base[1], *(f"{invented(rng, 40)} {passage}" for _ in range(5))]
    return [*found, None, "", " \n\t ", "two words", "two words", "é" * 300, "ab " * 400, "\n".join([passage, passage]), "the end"]


def table(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("s1", None)[i % 5 == 4], i, i, i, "g", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]] if rows else [], SCHEMA)


def everything(spark, documents):
    """Each operator's result on a table of documents."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language_id.train(documents)
    return {
        "languages": language_id.identify_languages(documents, model),
        "lines": line_dedup.drop_boilerplate_lines(documents),
        "groups": ngram_join.near_duplicate_groups(documents),
        "pieces": pieces.encode_texts(documents, vocabulary),
        "licenses": licenses.scan_licenses(documents),
        "personal": pii.find_personal_data(documents),
        "repeats": repeated_text.remove_repeated_text(documents),
    }


def test_rows_and_other_columns_stay(spark, texts):
    for rows in (texts, []):
        documents = table(spark, rows)
        for name, result in everything(spark, documents).items():
            assert result.count() == documents.count(), name
            assert {"doc_id", "lang", "source", "rank", "start", "size", "grams", "node"} <= set(result.columns), name


def test_languages_are_learned_from_text(spark):
    rng = random.Random(1)
    sounds = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, "".join(rng.choices(sounds[k] + " ", k=60)), k) for i, k in enumerate(list(sounds) * 40)]
    learned, held_out = (spark.createDataFrame(x, "doc_id bigint, text string, lang string") for x in (rows[:90], [*rows[90:], (200, "12 !?", "aa"), (201, None, "aa")]))
    found = language_id.identify_languages(held_out, language_id.train(learned)).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 200 else r.lang) and 0 <= r.score <= 1 for r in found)
    codes = language_id.codewords(12)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) >= 10


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"menu\nown {i}\n\nend", "a") for i in range(10)] + [(i, f"menu\nown {i}", "b") for i in range(10, 13)] + [(20, "menu", None), (21, None, "a")]
    result = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert result[3].text == "own 3\n" and result[3].n_lines_dropped == 2
    assert result[11].text == "menu\nown 11" and result[20].text == "menu" and result[21].text is None


def test_boilerplate_lines_equal_counting_pages(spark, texts):
    """Sites of random size whose pages share random lines; columns are named like the operator's own."""
    rng, rows = random.Random(8), []
    for site in ("a", "b", "c", None):
        shared = [invented(rng, 4) for _ in range(12)]
        for _ in range(rng.randint(30, 120)):
            own = [invented(rng, 5) for _ in range(3)] + [s for k, s in enumerate(shared) if rng.random() < k / 60]
            rng.shuffle(own)
            rows += [(len(rows), "\n".join(own), site)] * rng.choice((1, 1, 3))
    rows = [(i, text, site, "x", "y", "z") for i, (_, text, site) in enumerate(rows)]
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string, _site string, _page string, __drop string")).collect()}
    dropped = 0
    for i, text, site, *_ in rows:
        pages = {t for _, t, s, *_ in rows if s == site}
        on = lambda line: sum(line in p.split("\n") for p in pages)
        kept = [line for line in text.split("\n") if site is None or on(line) < 5 or on(line) <= 0.05 * len(pages)]
        assert found[i].text == "\n".join(kept) and found[i]._site == "x"
        dropped += found[i].n_lines_dropped
    assert dropped > 50


def test_boilerplate_on_a_twelfth_of_the_pages_is_dropped(spark):
    rows = [(i, f"footer 0\nown {i}\nquoted {i % 50}" if i % 25 == 0 else f"own {i}\nquoted {i % 50}", "a") for i in range(100)]
    rows += [(i, f"own {i}\nfooter 0", "a") for i in range(100, 104)]
    result = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    cleaned = line_dedup.drop_boilerplate_lines(result).collect()
    assert not any("footer" in r.text for r in cleaned) and sum(r.n_lines_dropped for r in cleaned) == 8
    assert all(f"own {r.doc_id}" in r.text for r in cleaned) and sum("quoted" in r.text for r in cleaned) == 100


def test_near_duplicate_groups_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in combinations(range(len(sets)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    found = ngram_join.near_duplicate_groups(table(spark, texts)).dropDuplicates(["doc_id"]).collect()
    group = {r.doc_id: r.group_key for r in found}
    assert {r.doc_id: r.n_shingles for r in found} == dict(enumerate(map(len, sets)))
    for i, j in combinations(range(len(sets)), 2):
        assert (group[i] is not None and group[i] == group[j]) == (root[i] == root[j])
    kept = ngram_join.keep_one_per_group(table(spark, texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i in set(root))


def test_repeated_windows_equal_a_scan_of_all(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated_text(table(spark, texts)).collect()} == expected


def test_pieces_equal_the_library_and_decode_again(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = SentencePieceProcessor(model_file=path), pieces.load_vocabulary(path)
    texts = [*texts, "  two  spaces\tand\x00 梦 😀 <s> ", "hello" * 50, "=" * 100_000, "ab" * 5000 + "the" * 70]
    encoded = pieces.encode_texts(table(spark, texts), vocabulary)
    assert all(list(r.pieces) == library.encode(texts[r.doc_id] or "") for r in encoded.collect())
    assert all(r.text == (texts[r.doc_id] or "") for r in pieces.decode_pieces(encoded, vocabulary).collect())
    broken = spark.createDataFrame([(1, [vocabulary.byte_ids[32].item(), vocabulary.byte_ids[255].item()]), (2, None), (3, [])], "doc_id bigint, pieces array<int>")
    assert [r.text for r in pieces.decode_pieces(broken, vocabulary).collect()] == ["\ufffd", "", ""]


def test_edited_benchmark_copies_are_found(spark):
    rng = random.Random(5)
    items = [invented(rng, 30) for _ in range(4)]
    words = items[1].split()
    edited = " ".join([*words[:8], "changed", *words[9:20], *words[21:]])
    documents = [f"{invented(rng, 50)} {items[0].upper()}, {invented(rng, 50)}", edited, invented(rng, 200), " ".join(words[:9]), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id bigint, text string")
    rows = spark.createDataFrame(list(enumerate(documents)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_benchmark_copies(rows, benchmark).collect()) == [(0, 0), (1, 1)]
    assert decontamination.drop_benchmark_copies(rows, benchmark).count() == 4
    assert decontamination.find_benchmark_copies(rows, benchmark.limit(0)).count() == decontamination.find_benchmark_copies(rows.limit(0), benchmark).count() == 0
    clashing = decontamination.find_benchmark_copies(rows.withColumn("score", F.lit("x")).withColumn("item_id", F.lit(0)), benchmark)
    assert clashing.columns == ["doc_id", "item_id", "score"] and {r.item_id for r in clashing.collect()} == {0, 1}


def test_an_edited_copy_is_found_however_often_it_stands(spark):
    rng = random.Random(6)
    item = invented(rng, 38)
    edited = " ".join("changed" if i % 6 == 5 else word for i, word in enumerate(item.split()))
    documents = [item, *(f"{invented(rng, 20)} {edited} {invented(rng, 20)}" for _ in range(25)), " ".join(item.split()[:5])]
    rows = spark.createDataFrame(list(enumerate(documents)), "doc_id bigint, text string")
    found = decontamination.find_benchmark_copies(rows, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(26))


def test_a_copy_with_every_fourth_word_replaced_is_found(spark):
    item = invented(random.Random(7), 38)
    edited = " ".join("changed" if i % 4 == 3 else word for i, word in enumerate(item.split()))
    found = decontamination.find_benchmark_copies(spark.createDataFrame([(0, edited)], "doc_id bigint, text string"), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert [round(r.score, 3) for r in found.collect()] == [0.645]


def test_license_phrases_and_notices(spark):
    rows = [(0, "All rights\nRESERVED. cc-by, (cc by)"), (1, "Licensed under the Apache License, Version 2.0"), (2, "rights reserved all"), (3, None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[0].phrase_starts == [0, 3, 5] and found[0].phrase_labels == ["cc-by", "reserved"] and found[0].n_words == 7
    assert found[1].labels == ["apache-2.0"] and found[2].labels == [] and found[3].n_words == 0


def test_personal_data_patterns_equal_plain_expressions():
    """The addresses and numbers are random, made up for this test."""
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    rng = random.Random(2)
    for _ in range(5000):
        text, expected = "".join(rng.choices("a1@.+- ()25\n_é", weights=[3, 8, 3, 5, 1, 2, 3, 1, 1, 3, 3, 1, 1, 1], k=50)), []
        for kind, expression in enumerate(plain):
            for m in re.finditer(expression, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = (True, all(int(p) < 256 for p in m[0].split(".")) if kind == 1 else True, pii.is_card(digits), 9 <= len(digits) <= 15)[kind]
                expected += [(m.start(), kind, m.end())] * good
        assert pii.pattern_spans(text) == sorted(expected)
    assert pii.is_card("4111111111111111") and not pii.is_card("4111111111111112")


def test_shape_field_finds_a_number_without_country_code():
    """The number is made up for this test."""
    text = "please call (415) 555-0177, it is version 3.1 of 2020"
    assert pii.field_spans([text], pii.ShapeField()) == [[(12, 3, 26)]]


def test_main_text_of_pages_with_and_without_article(spark):
    page = "<html><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>{}<section class=comments><p>me too</p></section><footer>&copy; {}</footer>"
    rows = [(i, "http://h.example/x", page.format(f"<div class=text><h1>T{i}</h1><p>One &amp;\n  <b>t</b>wo {i}<p>Three{i}</div>", i)) for i in range(40)]
    rows += [(50, "http://g.example", page.format("<article><p>a<br>b</article>", 1)), (51, None, "plain"), (52, "http://h.example", None), (53, "http://h.example", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[7] == "T7\n\nOne & two 7\n\nThree7" and found[50] == "a b" and found[51] == "plain" and found[52] == found[53] == ""


def test_wrappers_named_like_side_parts_keep_their_article():
    side = "<div class=sidebar>Links</div><section class=comments><article class=comment>me too</article></section>"
    for page in ("<div class='site has-sidebar'><article>{}</article>{}</div>", "<article class='post category-social'>{}</article>{}", "<form><main>{}</main>{}</form>"):
        assert main_text.extract(page.format("<p>The whole article", side)) == "The whole article"
    assert main_text.extract("<form><div class=text><p>No article element here</div></form>") == "No article element here"


def test_broken_markup_loses_no_text():
    """Invented pages with stray quotes, deep nesting and tags that never end."""
    assert main_text.extract("<article><p title=it's>One <a href='x' title='John's house'>two</a><p class=notice-board>three</article>") == "One two\n\nthree"
    deep = "<article>" + "<div>a" * 3000 + "</div>b" * 3000 + "</article><footer>c</footer>"
    assert re.sub(r"\s", "", main_text.extract(deep)) == "a" * 3000 + "b" * 3000
    started = time.process_time()
    assert main_text.extract('<p>x' + '<a "' * 50_000).startswith("x")
    assert time.process_time() - started < 5


def test_varying_text_is_kept_and_constant_blocks_go(spark):
    page = "<div class=site><div class=top>My site</div><div class=intro><h1>Title {0}</h1></div><div class=promise>We print daily</div><div class=body><p>First {0}<p>Second {0}</div></div>"
    rows = [(i, "http://n.example/a", page.format(i // 2)) for i in range(80)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Title {0}\n\nFirst {0}\n\nSecond {0}".format(i // 2) for i in range(80)}
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_neighbours_reach_high_recall(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        sims = np.round(unit @ unit[q], 12)
        sims[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(3000), -sims))[:5].tolist()))
    assert hits >= 0.9 * 5 * 60 and set(Counter(r.query_id for r in found).values()) == {5} and max(r.query_id for r in found) < 3000


def test_rounds_improve_a_poor_first_graph(spark, monkeypatch):
    """Groups are kept small, so that the first splits find less than half of the nearest vectors."""
    monkeypatch.setattr(neighbours, "_GROUP", 64)
    vectors = np.random.default_rng(2).standard_normal((2500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    nodes = neighbours.distinct_vectors(table, "vec_id", "embedding", 1).checkpoint()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {(q, int(i)) for q in range(0, 2500, 25) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    recall = lambda graph: len(nearest & {(r.node, r.near) for r in graph.where("node % 25 = 0").collect()}) / len(nearest)
    first, improved = (recall(neighbours.neighbour_graph(nodes, splits=2, rounds=n)) for n in (0, 8))
    assert first < 0.5 and improved >= 0.9


def test_neighbours_among_near_copies_reach_high_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 64)).astype(np.float32)
    vectors[:1000] = vectors[0] + 0.07 * rng.standard_normal((1000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    nearest = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 1000, 50)}
    assert sum(r.vec_id in nearest.get(r.query_id, ()) for r in found) >= 0.9 * 5 * len(nearest)


def test_ranked_search_meets_no_empty_blocks_of_queries(spark):
    """Every segment is joined with every partition of the queries; few queries fill one."""
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    documents = spark.range(40).selectExpr("id as doc_id", "concat('word', id % 7) as text").repartition(4)
    queries = spark.createDataFrame([(1, "word3"), (2, "none")], "item_id bigint, text string")
    context = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("ranked search", "")
        found = ranked_search.search_ranked(documents, queries).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r.item_id, r.doc_id) for r in found} == {(1, i) for i in range(3, 40, 7)}
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("ranked search") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == 50


def test_encoding_leaves_no_words_in_idle_workers(spark, texts):
    def encoders(batches):
        import gc

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "Encoder" for x in gc.get_objects())]})

    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces.encode_texts(table(spark, texts), vocabulary).collect()
    assert {r.n for r in spark.range(8).mapInArrow(encoders, "n bigint").collect()} == {0}


def test_encoder_keeps_few_long_words():
    encoder = pieces.Encoder(pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    letters = random.Random(0)
    for _ in range(15):
        # Texts without spaces, made up for this test.
        assert all(map(len, encoder.encode(["".join(letters.choices("abcdefgh", k=20_000)) for _ in range(10)])))
    assert sum(map(len, encoder.known)) < 2_000_000
