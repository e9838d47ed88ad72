"""Ranked search of many queries over a corpus, exact for the ``k`` best documents.

The corpus is indexed in segments, each a few thousand documents with the postings of
the words that some query holds. A segment answers a query term at a time, rarest word
first: every posting adds to its document's accumulator. Once the words left can't lift
a new document to the ``k``-th best partial score, no accumulators are created any more;
those that still can reach it are updated to their exact scores. A task carries the
best scores of one segment on to the next, and Spark merges the tasks' best documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices
from lexiframe.llm.graph import key_filter, may_hold
from lexiframe.llm.shingles import word_hashes, word_spans

#: Bytes between terms: all of ASCII but letters and digits.
_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_QUERY_BLOCK = 500
_SEGMENT = "ids array<bigint>, lengths array<bigint>, terms array<bigint>, starts array<bigint>, rows array<int>, counts array<int>"


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bounds, terms)`` of runs of texts; A-Z count as a-z."""
    for first, data, ends in byte_slices(texts):
        starts, stops = word_spans(data, ends, _IS_GAP)
        yield first, np.searchsorted(starts, ends), word_hashes(data, starts, stops).view(np.int64)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, bounds, terms in _terms(batch.column("text")):
            ids = batch.column("query_id").take(pa.array(np.repeat(np.arange(len(bounds) - 1) + first, np.diff(bounds))))
            yield pa.RecordBatch.from_arrays([ids, pa.array(terms)], names=["query_id", "term"])


def _segments(wanted: np.ndarray):
    """One row per Arrow batch: its documents with terms, and the postings of wanted terms by term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = np.zeros(len(batch), np.int64), [np.zeros((3, 0), np.int64)]
            for first, bounds, terms in _terms(batch.column("text")):
                sizes = np.diff(bounds)
                lengths[first : first + len(sizes)] = sizes
                held = np.flatnonzero(may_hold(wanted, terms))
                rows = np.searchsorted(bounds, held, "right") - 1 + first
                order = np.lexsort((terms[held], rows))
                rows, terms = rows[order], terms[held][order]
                begins = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(terms, prepend=0) != 0)) if len(rows) else rows
                found.append(np.stack([rows[begins], terms[begins], np.diff(begins, append=len(rows))]))
            rows, terms, counts = np.concatenate(found, axis=1)
            by_term = np.argsort(terms, kind="stable")
            distinct, starts = np.unique(terms[by_term], return_index=True)
            filled = np.flatnonzero(lengths)
            if len(filled):
                place = np.cumsum(lengths > 0) - 1
                ids = batch.column("doc_id").take(pa.array(filled))
                columns = [ids.to_numpy(zero_copy_only=False), lengths[filled], distinct, np.append(starts, len(rows)), place[rows[by_term]].astype(np.int32), counts[by_term].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=[f.partition(" ")[0] for f in _SEGMENT.split(", ")])

    return run


def best_of_segment(
    terms: list[tuple[int, int, np.ndarray, np.ndarray]], penalty: np.ndarray, k: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, scores)`` of the documents that may be among the ``k`` best, with exact scores.

    ``terms`` are ``(weight, uses in the query, rows, counts)`` of the postings, rarest
    first, and ``least`` is a score that the ``k`` best are known to reach.
    """
    gains = [uses * weight * ((10**9 * counts) // (1000 * counts + 8 * penalty[rows])) for weight, uses, rows, counts in terms]
    bounds = np.cumsum([int(g.max()) if len(g) else 0 for g in gains][::-1])[::-1]
    scores, open_, alive = np.zeros(len(penalty), np.int64), True, None
    for (_, _, rows, _), gain, left in zip(terms, gains, bounds, strict=True):
        if open_ and left < least:
            open_, alive = False, scores > 0
        if open_:
            scores[rows] += gain
        else:
            alive &= scores + left >= least
            held = alive[rows]
            scores[rows[held]] += gain[held]
        if np.count_nonzero(scores) >= k:
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores >= max(least, 1))
    return found, scores[found]


def _search(k: int, n_documents: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, terms, starts, rows, counts = (batch.column(f.partition(" ")[0])[row].values.to_numpy() for f in _SEGMENT.split(", "))
                penalty = 25 + 75 * lengths * n_documents // n_terms
                for query in batch.column("queries")[row].as_py():
                    at = np.searchsorted(terms, [t["term"] for t in query["terms"]])
                    held = [
                        (t["weight"], t["uses"], rows[starts[i] : starts[i + 1]], counts[starts[i] : starts[i + 1]].astype(np.int64))
                        for t, i in zip(query["terms"], at, strict=True)
                        if i < len(terms) and terms[i] == t["term"]
                    ]
                    known = best.get(query["query_id"], np.zeros((2, 0), np.int64))
                    found, scores = best_of_segment(held, penalty, k, int(known[0, -1]) if known.shape[1] == k else 0)
                    both = np.concatenate((known, np.stack((scores, ids[found]))), axis=1)
                    best[query["query_id"]] = both[:, np.lexsort((both[1], -both[0]))[:k]]
        queries = [q for q, found in best.items() for _ in range(found.shape[1])]
        scores, ids = np.concatenate([*best.values(), np.zeros((2, 0), np.int64)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(ids), pa.array(scores)], names=["query_id", "doc_id", "score"])

    return run


def search_ranked(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(<query_id>, rank, doc_id, score)``: the ``k`` highest-scoring documents of every query.

    A term is a run of letters, digits and non-ASCII characters; A-Z count as a-z. With N
    documents that have a term, L terms in all, n in a document, and a term that df
    documents hold and this one tf times, the term is worth ``floor(1000 * ln((2N + 2) /
    (2df + 1))) * (10^9 * tf div (1000 * tf + 8 * m))``, where ``m = 25 + 75 * n * N div L``.
    A score is the sum over the query's terms, repeated ones included; 0 is no match. Equal
    scores go by the smaller id.

    Ids are whole numbers; rows without one take no part. Null texts and texts without a
    term match nothing. Rows of queries that share an id are one query, and each row of
    documents is a document of its own. Every document is searched; a query may be of any
    length. Terms are compared by 64-bit hashes.
    """
    asked = queries.select(F.col(query_id).cast("long").alias("query_id"), text).where("query_id is not null")
    uses = asked.mapInArrow(_query_terms, "query_id bigint, term bigint").groupBy("query_id", "term").agg(F.count("*").alias("uses")).checkpoint()
    corpus = documents.select(F.col(doc_id).cast("long").alias("doc_id"), text).where("doc_id is not null")
    segments = corpus.mapInArrow(_segments(key_filter(uses, "term")), _SEGMENT).checkpoint()

    totals = segments.agg(F.sum(F.size("ids")).alias("documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("terms")).first()
    n_documents, n_terms = totals["documents"] or 0, totals["terms"] or 1
    held = segments.select(F.explode(F.transform("terms", lambda term, i: F.struct(term.alias("term"), (F.get("starts", i + 1) - F.get("starts", i)).alias("n")))).alias("held"))
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.sum("held.n") + 1)))
    weights = held.groupBy("held.term").agg(weight.alias("weight"))

    terms = F.sort_array(F.collect_list(F.struct("weight", "term", "uses")), asc=False)
    whole = uses.join(weights, "term").groupBy("query_id").agg(terms.alias("terms")).checkpoint()
    n_blocks = -(-whole.count() // _QUERY_BLOCK)
    blocks = whole.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(max(1, n_blocks)))).agg(F.collect_list(F.struct("query_id", "terms")).alias("queries")).select("queries")
    blocks = blocks.coalesce(max(1, n_blocks))  # every segment meets every partition, so none may be empty

    found = segments.crossJoin(blocks).mapInArrow(_search(k, n_documents, n_terms), "query_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")
