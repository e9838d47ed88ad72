"""Exact copies of documents, found by comparing recipes of content-defined chunks.

Each text is cut where its own bytes say so, so equal texts have equal chunks and long
texts that share passages share chunks. A chunk is known by a 128-bit key, and a text
by its recipe, the ordered list of its chunks' keys. Only recipes cross the network to
be compared. Then the keys are verified: of the texts whose recipe stands more than once,
every distinct chunk is moved once, and no key may stand for two different contents. If
one does, all chunks get new keys by another hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.shingles import byte_hashes, byte_sums

_SHORTEST, _LONGEST = 1 << 12, 1 << 16
_WINDOW = 32
_KEY_BYTES = 16


def chunk_key(turn: int, chunk: bytes) -> bytes:
    """The key of a chunk under the hash of one turn."""
    return blake2b(chunk, digest_size=_KEY_BYTES, salt=turn.to_bytes(8, "little")).digest()


def cut_points(data: bytes, shortest: int = _SHORTEST, longest: int = _LONGEST) -> list[int]:
    """Where the chunks of a text end, the last one at its end.

    A chunk ends after a window of bytes whose hash is 0 modulo ``shortest``, once it has
    ``shortest`` bytes, and at the latest after ``longest``. What stands before it
    doesn't matter, so cuts fall into step again after a difference.
    """
    if len(data) <= shortest:
        return [len(data)] if data else []
    found = []
    for begin in range(0, len(data), 1 << 20):  # so that a very long text needs little memory at once
        piece = np.frombuffer(data[begin : begin + (1 << 20) + _WINDOW - 1], np.uint8)
        starts = np.arange(max(0, len(piece) - _WINDOW + 1))
        hashes = byte_hashes(byte_sums(piece), starts, starts + _WINDOW)
        found.append(np.flatnonzero(hashes % np.uint64(shortest) == 0) + begin + _WINDOW)
    ends, last = [], 0
    for end in [*np.concatenate(found).tolist(), len(data)]:
        while end - last > longest:
            last += longest
            ends.append(last)
        if end - last >= shortest or end == len(data) > last:
            last = end
            ends.append(last)
    return ends


def _chunks(data: bytes) -> list[bytes]:
    ends = cut_points(data)
    return [data[i:j] for i, j in zip([0, *ends], ends, strict=False)]


def _recipes(key: Callable[[int, bytes], bytes], turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            recipes = [b"".join(key(turn, c) for c in _chunks(t.as_py() or b"")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(recipes, pa.binary())], names=["rest", "recipe"])

    return run


def _distinct_chunks(key: Callable[[int, bytes], bytes], turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).unique()
            chunks = {c for t in texts for c in _chunks(t.as_py() or b"")}
            yield pa.RecordBatch.from_arrays([pa.array([key(turn, c) for c in chunks], pa.binary()), pa.array(chunks, pa.binary())], names=["key", "chunk"])

    return run


def find_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", key: Callable[[int, bytes], bytes] = chunk_key) -> DataFrame:
    """Add to every row ``keep_id``, the largest id with the same text, ``group_size`` and ``kept``.

    Texts are equal when their UTF-8 bytes are; a null text is empty. The text itself isn't
    returned, all other columns are; columns with the names of the added ones are replaced.
    A null id counts as the smallest, and every row that carries a text's largest id is kept.

    The rows of a text with very many copies never have to meet: counts are folded in
    each task first, and Spark can split the joins that follow.
    """
    documents = documents.drop("keep_id", "group_size", "kept")
    rest = [k for k in documents.columns if k != text]
    packed = documents.select(F.struct(F.lit(True).alias("_row"), *[F.col(f"`{k}`") for k in rest]).alias("rest"), F.col(f"`{text}`").alias("text"))
    own_id = F.col("rest")[doc_id]
    for turn in count():
        recipes = packed.mapInArrow(_recipes(key, turn), f"rest {packed.schema['rest'].dataType.simpleString()}, recipe binary").checkpoint()
        groups = recipes.groupBy("recipe").agg(F.max(own_id).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1").checkpoint()
        # A recipe that stands once belongs to a text without copies, whatever its keys stand for.
        copied = recipes.join(groups, "recipe", "left_semi").select(own_id.alias("copied")).distinct()
        texts = packed.join(copied, own_id.eqNullSafe(F.col("copied")), "left_semi").select("text")
        contents = texts.mapInArrow(_distinct_chunks(key, turn), "key binary, chunk binary").distinct()
        if contents.groupBy("key").count().where("count > 1").isEmpty():
            break
    keep = F.when(F.col("group_size").isNull(), own_id).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        *[F.col("rest")[k].alias(k) for k in rest],
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(own_id).alias("kept"),
    )
