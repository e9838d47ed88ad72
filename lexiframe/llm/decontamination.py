"""Search for copies of benchmark items in training texts, edited ones included.

Word n-grams of the items are seeds. Where a text holds one, its passage is
aligned with the item by Smith-Waterman, so that replaced, missing and added
words cost a little and don't hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices
from lexiframe.llm.graph import key_filter, may_hold
from lexiframe.llm.shingles import ngrams, word_hashes, word_spans

_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words: letters and digits, in lower case."""
    for _, data, ends in byte_slices(pc.utf8_lower(texts.fill_null(""))):
        starts, stops = word_spans(data, ends, _IS_GAP)
        bounds = np.searchsorted(starts, ends)
        yield from np.split(word_hashes(data, starts, stops), bounds[1:-1])


def _items(seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = list(_word_lists(batch.column("text")))
            grams = [np.unique(ngrams(words, seed_words)).view(np.int64) for words in lists]
            columns = [pa.array([x.tobytes() for x in lists], pa.binary()), pa.array(map(len, lists), pa.int64()), pa.array(grams, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *columns], names=["item_id", "item", "n_words", "grams"])

    return run


def _passages(seed_words: int, seeds: np.ndarray, reach: int):
    """The stretches of each text within ``reach`` words of a possible seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, passages, found = [], [], []
            for row, words in enumerate(_word_lists(batch.column("text"))):
                grams = ngrams(words, seed_words).view(np.int64)
                at = np.flatnonzero(may_hold(seeds, grams))
                for group in np.split(at, np.flatnonzero(np.diff(at) > reach) + 1) if len(at) else ():
                    rows.append(row)
                    passages.append(words[max(0, group[0] - reach) : group[-1] + seed_words + reach].tobytes())
                    found.append(np.unique(grams[group]))
            columns = [batch.column("rest").take(pa.array(rows, pa.int64())), pa.array(passages, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "passage", "passage_grams"])

    return run


def alignment_score(passage: np.ndarray, item: np.ndarray) -> float:
    """The best local alignment's score as a share of a full copy's (0 to 1).

    A matching word counts 1, a replaced, missing or added word -0.5.
    """
    if not len(item) or not len(passage):
        return 0.0
    slope = 0.5 * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = np.maximum(row - 0.5, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -0.5))
        row = np.maximum.accumulate(step + slope) - slope
        best = max(best, row.max())
    return best / len(item)


def _align(min_score: float):
    """Pairs that score ``min_score``; a pair is aligned only if the passage has enough of the item's words for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scores = [], []
            for row, pair in enumerate(zip(batch.column("passage").to_pylist(), batch.column("item").to_pylist(), strict=True)):
                passage, item = (np.frombuffer(x, np.uint64) for x in pair)
                if np.isin(item, passage).mean() >= min_score and (score := alignment_score(passage, item)) >= min_score:
                    rows.append(row)
                    scores.append(score)
            found = batch.select(["passage_key", "item_id"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(scores, pa.float64())], names=["passage_key", "item_id", "score"])

    return run


def find_benchmark_copies(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", seed_words: int = 3, min_score: float = 0.6
) -> DataFrame:
    """Rows ``(<other columns of documents>, item_id, score)``, one per text and copied item.

    ``benchmark`` has ``item_id`` and ``text``. A seed is an n-gram of
    ``seed_words`` words (the whole item if it is shorter). Every distinct passage
    that shares a seed with an item is compared with it, however frequent the seed
    is: a copy that itself stands in many texts makes its own seeds frequent. With
    seeds of 3 words, a copy of 11 words or more that reaches a score of 0.6 by
    replaced words alone always keeps a seed; one with a word added after every
    second word keeps none and is missed. Null and empty texts and items match
    nothing. Repeated rows of documents count once. Columns of documents named ``item_id``
    or ``score`` are replaced.
    """
    documents = documents.select([F.col(f"`{k}`") for k in documents.columns if k == text or k not in ("item_id", "score")])
    rest = [k for k in documents.columns if k != text]
    packed = documents.select(F.struct(F.lit(True).alias("_row"), *[F.col(f"`{k}`") for k in rest]).alias("rest"), F.col(text).alias("text"))
    items = benchmark.select("item_id", "text").mapInArrow(_items(seed_words), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item binary, n_words bigint, grams array<bigint>")
    items = items.where("n_words > 0").checkpoint()
    seeds = items.select("item_id", F.explode("grams").alias("gram"))
    longest = items.agg(F.max("n_words")).first()[0] or 0

    schema = f"rest {packed.schema['rest'].dataType.simpleString()}, passage binary, passage_grams array<bigint>"
    passages = packed.mapInArrow(_passages(seed_words, key_filter(seeds, "gram"), longest), schema)
    passages = passages.withColumn("passage_key", F.xxhash64("passage")).checkpoint()
    distinct = passages.dropDuplicates(["passage_key"]).select("passage_key", "passage", "passage_grams")

    met = distinct.select("passage_key", F.explode("passage_grams").alias("gram")).join(seeds, "gram").select("passage_key", "item_id").distinct()
    pairs = met.join(distinct.select("passage_key", "passage"), "passage_key").join(items.select("item_id", "item"), "item_id")
    copies = pairs.mapInArrow(_align(min_score), f"passage_key bigint, item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double")
    best = passages.select("rest", "passage_key").join(copies, "passage_key").groupBy("rest", "item_id").agg(F.max("score").alias("score"))
    return best.select(*[F.col("rest")[k].alias(k) for k in rest], "item_id", "score")


def drop_benchmark_copies(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Leave out every document whose text holds a copy of a benchmark item."""
    key = F.xxhash64(text)
    found = find_benchmark_copies(documents.select(key.alias("_found"), text), benchmark, text).select("_found").distinct()
    return documents.join(found, key == F.col("_found"), "left_anti")
