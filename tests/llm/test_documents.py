"""Filter interactions, exact copies and ranked search against plain readings of their rules."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiframe.llm import exact_copies, filter_audit, ranked_search

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts, many of them equal, and odd ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(1, 5))) for _ in range(60)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    base += [b.upper() for b in base[:5]] + [b + " #tag" for b in base[5:12]]
    odd = [None, "", " \n", "É Σας 東京 123", "x" * 30000, ("ab " * 60_000), "one", "One", "$%"]
    return [*base, *rng.choices(base, k=60), *odd, *odd]


def table(spark, texts, columns="doc_id bigint, text string, source string, id int, part string, mask int, n int, rank int, term bigint, recipe string, keep_id int"):
    rows = [(i, t, (None, "", "s", "t")[i % 4], i, "p", 1, 1, 1, 1, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, columns)


def test_filter_counts_equal_applying_all_orders(spark, texts):
    labels = [(i, (1, 0, None)[i % 3], (0, 1)[i % 7 == 0]) for i in range(0, len(texts), 2)]
    found = filter_audit.audit_filters(table(spark, texts), spark.createDataFrame([*labels, labels[0]], LABELS)).collect()
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    documents = []
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        failed |= {"D": bool(re.search("[#$%&*|]", text)), "E": text in [t or "" for t in texts[:i]]}
        documents.append(((None, "", "s", "t")[i % 4] or "", {f for f in failed if failed[f]}, marks.get(i, (False, False))))
    counts, total = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, (good, toxic) in documents:
            first = min((order.index(f) for f in failed), default=5)
            for step, name in enumerate(order):
                here = step == first
                counts[part, order, step + 1] += Counter(kept=step < first, removed=here, redundant=name in failed and not here, unique_fails=failed == {name}, good_lost=here and good, toxic_lost=here and toxic)
                total[part, name] += here
    assert len(found) == len(counts) == 3 * 600
    for row in found:
        expected = counts[row.part, row.filter_order, row.step] | Counter(shapley=total[row.part, row.filter_order[row.step - 1]])
        assert {k: row[k] for k in row.asDict() if k not in ("part", "filter_order", "step")} == {k: expected[k] for k in filter_audit._COUNTS}


def test_filters_can_be_chosen(spark):
    documents = spark.createDataFrame([(1, "a", "s"), (2, "b", "s"), (3, "b", "s"), (None, "b", "s")], "doc_id bigint, text string, source string")
    found = filter_audit.audit_filters(documents, spark.createDataFrame([], LABELS), {"B": F.col("text") == "b"}, repeats="R").collect()
    assert {(r.filter_order, r.step): (r.removed, r.redundant, r.unique_fails, r.shapley) for r in found} == {
        ("BR", 1): (3, 0, 1, 4), ("BR", 2): (0, 2, 0, 2), ("RB", 1): (2, 0, 0, 2), ("RB", 2): (1, 2, 1, 4)
    }
    with pytest.raises(ValueError):
        filter_audit.audit_filters(documents, documents, {"E": F.lit(True)})


def test_exact_copies_share_the_largest_id(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = exact_copies.find_exact_copies(table(spark, texts))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected
    assert {"recipe", "rank", "source"} <= set(found.columns) and found.columns.count("keep_id") == 1


def test_chunk_keys_are_verified(spark, texts):
    """A hash that confuses different chunks in its first turn doesn't confuse texts."""

    def weak(turn, chunk):
        return exact_copies.chunk_key(turn, chunk if turn else chunk[:1])

    found = exact_copies.find_exact_copies(table(spark, texts), key=weak).collect()
    assert sorted(r.group_size for r in found) == sorted(Counter(t or "" for t in texts)[t or ""] for t in texts)


def test_chunks_fall_into_step_after_a_difference():
    data = np.random.default_rng(5).integers(97, 123, 3_000_000).astype(np.uint8).tobytes()
    ends, moved = exact_copies.cut_points(data), exact_copies.cut_points(b"x" * 777 + data)
    assert ends[-1] == len(data) and max(np.diff(ends)) <= 1 << 16 and len(ends) > 200
    assert len({e + 777 for e in ends} & set(moved)) > 0.95 * len(ends)
    assert exact_copies.cut_points(b"") == [] and exact_copies.cut_points(b"a" * 200_000)[-1] == 200_000


def plain_search(texts, queries, k):
    lists = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in [*texts, *queries]]
    lists, asked = lists[: len(texts)], lists[len(texts) :]
    n_documents, n_terms = sum(map(bool, lists)), sum(map(len, lists))
    holding = Counter(w for words in lists for w in set(words))
    for query, terms in enumerate(asked):
        scores = []
        for i, words in enumerate(lists):
            tf, m = Counter(words), 25 + 75 * len(words) * n_documents // n_terms
            parts = (math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in terms if tf[w])
            scores.append((-sum(parts), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield query, rank, i, -score


def test_search_equals_scoring_all_documents(spark, texts):
    queries = [texts[0], texts[3][:30], "one ONE two", None, "", "東京 σας 123", "nowhere", " ".join(t or "" for t in texts[:20])]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id bigint, text string")
    for k in (3, 200):
        found = ranked_search.search_ranked(table(spark, texts).repartition(3), asked, k).collect()
        assert sorted(map(tuple, found)) == sorted(plain_search(texts, queries, k))


def test_accumulators_are_no_longer_created_once_bounds_are_too_low():
    rare, common = np.array([4, 7]), np.arange(10)
    terms = [(9000, 1, rare, np.array([3, 2])), (1, 1, common, np.ones(10, np.int64))]
    rows, scores = ranked_search.best_of_segment(terms, np.full(10, 100), 2, 0)
    assert rows.tolist() == [4, 7] and scores[0] == 9000 * (3 * 10**9 // 3800) + 10**9 // 1800


def test_empty_tables(spark):
    none = table(spark, [])
    labels, items = spark.createDataFrame([], LABELS), spark.createDataFrame([], "item_id bigint, text string")
    item = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    results = [filter_audit.audit_filters(none, labels), exact_copies.find_exact_copies(none), ranked_search.search_ranked(none, item), ranked_search.search_ranked(table(spark, ["a"]), items)]
    assert [r.count() for r in results] == [0] * 4
