"""Removal of byte strings that already stand earlier in the corpus.

The suffixes of all texts are ordered by radix passes, most significant digit
first, and only as deep as the threshold length. The first digit of a suffix is
an anchor: of each window of threshold length, the byte string of fixed width
with the smallest hash, so that equal windows have equal anchors. Anchors that
stand only once end there. Among equal anchors, the second digit is the stretch
of text that the windows of the anchor cover together: where an earlier copy has
the same, all of them are repeated. The last pass compares whole windows, but only
in the first copy of each stretch, and only where an anchor has different ones.
Groups that are equal after the last pass are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices
from lexiframe.llm.shingles import byte_hashes, byte_sums

_SPREAD = 64  # windows that can share an anchor
_SEEN, _SPLIT = 1, 2  # what the second digit says: the stretch stands earlier, or its anchor also stands in others


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window, the position of its smallest hash, the leftmost if some are equal."""
    best, width = np.arange(len(hashes), dtype=np.int32), 1
    while width < _SPREAD:
        left, right = best[:-width], best[width:]
        best = np.where(hashes[left] <= hashes[right], left, right)
        width *= 2
    return best


def _texts(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, int]]:
    """``(row, byte sums, anchor of each window, start, stop)`` of the texts that hold a window."""
    width = length - _SPREAD + 1
    for first, data, ends in byte_slices(column):
        if len(data) < length:
            continue
        sums = byte_sums(data)
        at = np.arange(len(data) - width + 1)
        hashes = byte_hashes(sums, at, at + width)
        for row in np.flatnonzero(np.diff(ends) >= length):
            start, stop = int(ends[row]), int(ends[row + 1])
            yield first + int(row), sums, _anchors(hashes[start : stop - width + 1]), start, stop


def _stretches(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window of every run of windows that share an anchor, and each run's length."""
    begins = np.flatnonzero(np.diff(anchors, prepend=-1))
    return begins, np.diff(begins, append=len(anchors))


def _first_digits(length: int):
    width = length - _SPREAD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, sums, anchors, start, _ in _texts(batch.column("text"), length):
                begins, sizes = _stretches(anchors)
                at, first = start + anchors[begins], start + begins
                digits = byte_hashes(sums, at, at + width), byte_hashes(sums, first, first + sizes - 1 + length)
                rows.append(np.full(len(begins), row))
                columns.append((*(d.view(np.int64) for d in digits), begins))
            if rows:
                take = pa.array(np.concatenate(rows))
                anchor, stretch, begins = (np.concatenate(c) for c in zip(*columns, strict=True))
                ids = [batch.column(k).take(take) for k in ("doc", "text_key")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(anchor), pa.array(stretch), pa.array(begins, pa.int32())], names=["doc", "text_key", "anchor", "stretch", "start"])

    return run


def _states(batch: pa.RecordBatch, row: int, anchors: np.ndarray) -> np.ndarray:
    """What the first two digits say of each window."""
    begins, sizes = _stretches(anchors)
    state = np.zeros(len(anchors), np.int8)
    state[np.array(batch.column("starts")[row].as_py(), np.int64)] = batch.column("states")[row].as_py()
    return np.repeat(state[begins], sizes)


def _open_stretches(length: int):
    """The bytes of the stretches that the first two digits leave undecided."""
    width = length - _SPREAD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sums, anchors, start, _ in _texts(batch.column("text"), length):
                if batch.column("starts")[row].is_valid:
                    begins, sizes = _stretches(anchors)
                    left = _states(batch, row, anchors)[begins] == _SPLIT
                    begins, ends = begins[left], (begins + sizes)[left] - 1 + length
                    at, data = start + anchors[begins], batch.column("text")[row].as_py().encode()
                    ids = [pa.array([batch.column(k)[row].as_py()] * len(begins), pa.int64()) for k in ("doc", "text_key")]
                    stretches = pa.array([data[i:j] for i, j in zip(begins, ends, strict=True)], pa.binary())
                    columns = [pa.array(byte_hashes(sums, at, at + width).view(np.int64)), stretches, pa.array(begins, pa.int32())]
                    yield pa.RecordBatch.from_arrays([*ids, *columns], names=["doc", "text_key", "anchor", "stretch", "first"])

    return run


def _cut(length: int, rest: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            removed = [[] for _ in texts]
            for row, _, anchors, start, stop in _texts(batch.column("text"), length):
                if batch.column("starts")[row].is_valid:
                    repeated = _states(batch, row, anchors) == _SEEN
                    repeated[np.array(batch.column("repeated")[row].as_py() or [], np.int64)] = True
                    edges = np.zeros(stop - start + 1, np.int32)
                    edges[: len(repeated)] += repeated
                    edges[length:][: len(repeated)] -= repeated
                    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
                    removed[row] = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist()
            kept = [b"".join(t[i:j] for i, j in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)], strict=True)) for t, r in zip(texts, removed, strict=True)]
            spans = pa.array([[{"start": s, "end": e} for s, e in r] for r in removed], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [pa.array(map(len, texts), pa.int64()), spans, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in rest), *columns], names=[*rest, "n_bytes", "removed", "kept"])

    return run


def remove_repeated_text(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Replace each text by what is left without bytes that repeat earlier text.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    Strings are judged on the whole input and may overlap. Adds ``n_bytes``,
    ``removed`` (byte ranges, end exclusive) and ``kept``, the remaining bytes,
    which may begin or end within a character. Null and empty texts keep nothing;
    shorter texts stay whole. A null id comes first. Rows with the same id and
    text are one document and stay alike.
    """
    if length <= _SPREAD:
        raise ValueError(f"length must be over {_SPREAD} bytes")
    documents = documents.drop("n_bytes", "removed", "kept")
    rest = [f for f in documents.schema.fields if f.name != text]
    own = [F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("text_key")]
    keyed = documents.select(*own, F.col(text).alias("text"))
    place = F.struct("doc", "text_key", "start")

    digits = keyed.mapInArrow(_first_digits(length), "doc bigint, text_key bigint, anchor bigint, stretch bigint, start int")
    # Dealt and sorted once for both windows, before the places are packed for comparison.
    digits = digits.repartition("anchor").sortWithinPartitions("anchor", "stretch")
    alike, further = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    state = F.when(F.min(place).over(further) < place, _SEEN).when(F.min("stretch").over(alike) != F.max("stretch").over(alike), _SPLIT)
    known = digits.select("doc", "text_key", "start", state.cast("tinyint").alias("state")).where("state is not null")
    known = known.groupBy("doc", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("state").alias("states")).checkpoint()

    # Both passes over the texts read the same columns, so that one shuffle of the texts serves them.
    whole = documents.select(*own, F.col(text).alias("text"), F.struct(*[F.col(f.name) for f in rest]).alias("rest"))
    told = whole.join(known, ["doc", "text_key"], "left")
    # Stretches are cut into windows only after the shuffle: each is far smaller than the hashes of its windows.
    stretches = told.mapInArrow(_open_stretches(length), "doc bigint, text_key bigint, anchor bigint, stretch binary, first int").repartition("anchor")
    windows = stretches.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("stretch") - length)))
    windows = windows.select("doc", "text_key", "anchor", (F.col("first") + F.col("at")).alias("start"), F.xxhash64(F.substring("stretch", F.col("at") + 1, F.lit(length))).alias("window"))
    repeated = windows.withColumn("earliest", F.min(place).over(Window.partitionBy("anchor", "window"))).where(F.col("earliest") < place)
    repeated = repeated.groupBy("doc", "text_key").agg(F.collect_list("start").alias("repeated"))

    joined = told.join(repeated, ["doc", "text_key"], "left")
    kept = joined.select("text", "starts", "states", "repeated", "rest")
    schema = f"rest {kept.schema['rest'].dataType.simpleString()}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    return kept.mapInArrow(_cut(length, ["rest"]), schema).select("rest.*", "n_bytes", "removed", "kept")
