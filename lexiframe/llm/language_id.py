"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each bit a binary classifier
over byte trigrams tells the languages with +1 from those with -1; the language
whose codeword loses least against all margins is the prediction. A text whose
best two codewords are nearly as good is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices

BUCKETS = 1 << 15
UNKNOWN = "und"

#: Lower-case ASCII letters and the bytes of other scripts stay; all else is a word break.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """``codes[language, bit]`` in {-1, 1} and ``weights[bit, trigram bucket]``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per class: every split for up to five, else random splits.

    With more classes the code has ten bits per bit of class number, drawn with
    a fixed seed, so that any two rows differ in about half of the columns.
    """
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(splits, np.int8).reshape(-1, n).T
    rng = np.random.default_rng(0)
    columns = [np.where(rng.permutation(n) < n // 2, 1, -1) for _ in range(10 * int(np.ceil(np.log2(n))))]
    return np.array(columns, np.int8).T


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, buckets, ends)``: the hashed byte trigrams of each text's words."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    padded = pc.binary_join_element_wise(" ", lowered, " ", "")
    for first, data, ends in byte_slices(padded):
        letters = _LETTER[data]
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
        keep[ends[:-1]] = True
        ends = np.concatenate(([0], np.cumsum(keep)))[ends]
        x = np.append(letters[keep], np.zeros(2, np.uint8)).astype(np.uint32)
        h = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)
        yield first, (h >> np.uint32(17)).astype(np.int32), ends


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist(), object)
        for first, buckets, ends in _trigrams(batch.column("text")):
            for row, language in enumerate(languages[first : first + len(ends) - 1]):
                own = buckets[ends[row] : max(ends[row], ends[row + 1] - 2)]
                total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                total += np.bincount(own, minlength=BUCKETS)
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"language": pa.array([language] * len(seen), pa.string()), "bucket": pa.array(seen, pa.int32()), "n": total[seen]}
        )


def train(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Fit the bit classifiers on labelled rows.

    About ``per_language`` rows of each language are used, chosen by a hash of
    the whole row; that bounds the work of training at any size of the table.
    What reaches the driver is one count per language and trigram bucket. Rows
    without text or language take no part; without any row the model knows no
    language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64("*").alias("key")).where(
        F.col("text").isNotNull() & F.col("language").isNotNull()
    )
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.int8), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    chosen = rows.where(F.pmod("key", F.lit(1 << 30)) < share[F.col("language")] * (1 << 30)).select("text", "language")
    counted = chosen.mapInArrow(_count_trigrams, "language string, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), BUCKETS), 0.1)
    counts[np.searchsorted(languages, counted["language"]), counted["bucket"]] += counted["n"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(weights, np.float32).reshape(-1, BUCKETS))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row of margins and its share of the evidence (0 to 1)."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :]).sum(axis=2)
    shares = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / shares.sum(axis=1)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text", ambiguous_below: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, from its whole text.

    A null text and one without a letter get ``und`` and score 0, as does every
    row when the model knows no language; these aren't flagged as ambiguous.
    Columns named like the new ones are replaced. Rows are never dropped or merged.
    """
    outputs = ("lang_pred", "score", "ambiguous")
    kept = documents.drop(*outputs)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(text).cast(pa.string())
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if model.languages:
                for first, buckets, ends in _trigrams(texts):
                    stops = np.maximum(ends[:-1], ends[1:] - 2)
                    margins = np.empty((len(stops), len(model.weights)))
                    for bit, weight in enumerate(model.weights):
                        sums = np.concatenate(([0.0], np.cumsum(weight[buckets], dtype=np.float64)))
                        margins[:, bit] = (sums[stops] - sums[ends[:-1]]) / np.sqrt(np.maximum(stops - ends[:-1], 1))
                    best[first : first + len(stops)], score[first : first + len(stops)] = decode(model, margins)
                lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                best, score = np.where(lettered, best, len(names) - 1), np.where(lettered, score, 0.0)
            known = best < len(names) - 1
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score < ambiguous_below))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *outputs])

    return kept.mapInArrow(predict, schema)


def learning_fold(doc_id: Column) -> Column:
    """True for documents to learn from; the others (every fourth by checksum) are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(True))
