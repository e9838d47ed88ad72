"""How the filters of a corpus interact: what each removes in every order of applying them.

A document that several filters reject is removed by the first one that meets it. A
filter's own count therefore says little; it depends on the order. All documents that
the same filters reject behave alike, so they are counted first, by their source and
their set of failed filters. For those few sets a minimum-plus product finds the step
that removes them in every order: a mask matrix, 0 where a filter rejects the set and
out of reach elsewhere, is combined by addition and minimum with a matrix of each
filter's position in each order. Weighted sums scattered by these steps are the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_MOST_FILTERS = 7  # 5,040 orders


def quality_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, much in capitals, markup signs."""
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, steps)`` over all orders of the filters.

    ``positions[f, o]`` is filter ``f``'s step in order ``o`` (from 1). ``steps[m, o]``
    is the step that removes documents failing the filters whose bits are set in
    ``m``, or ``n_filters + 1`` if none does.
    """
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1).T + 1
    failed = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    unreached = np.where(failed == 1, 0, n_filters + 1)
    steps = (unreached[:, :, None] + positions).min(axis=1)
    return positions, np.minimum(steps, n_filters + 1)


def order_counts(n_filters: int, masks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Counts of one source, an array of ``(orders, steps, counts)``.

    ``weights`` has a row per mask with its documents, good ones and toxic ones.
    """
    positions, all_steps = removal_steps(n_filters)
    steps, n_orders = all_steps[masks] - 1, positions.shape[1]
    removed = np.zeros((n_orders, n_filters + 1, 3), np.int64)
    np.add.at(removed, (np.arange(n_orders), steps), weights[:, None])
    failed = (masks[:, None] >> np.arange(n_filters) & 1) == 1
    alone = np.array([weights[masks == 1 << f, 0].sum() for f in range(n_filters)])
    failing = np.array([weights[failed[:, f], 0].sum() for f in range(n_filters)])
    filter_at = np.argsort(positions, axis=0).T
    gone = removed[:, :n_filters, 0]
    total = np.zeros(n_filters, np.int64)
    np.add.at(total, filter_at, gone)
    kept = weights[:, 0].sum() - gone.cumsum(axis=1)
    lost = removed[:, :n_filters]
    return np.stack([kept, gone, failing[filter_at] - gone, alone[filter_at], lost[:, :, 1], lost[:, :, 2], total[filter_at]], axis=2)


def _reports(names: list[str]):
    orders = ["".join(order) for order in permutations(names)]
    steps = len(orders) * len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column("part"), batch.column("sets").to_pylist(), strict=True):
                masks = np.array([s["mask"] for s in sets])
                weights = np.array([[s["n"], s["good"], s["toxic"]] for s in sets], np.int64)
                counts = order_counts(len(names), masks, weights).reshape(steps, -1)
                columns = [pa.array([part.as_py()] * steps), pa.array(np.repeat(orders, len(names)).tolist()), pa.array(list(range(1, len(names) + 1)) * len(orders), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts.T)], names=["part", "filter_order", "step", *_COUNTS])

    return run


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    repeats: str = "E",
    part: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """What every filter removes from each part of a corpus, at each step of all orders.

    ``filters`` maps one-letter names to the conditions on ``text`` under which a
    document fails; :func:`quality_filters` are the default. One more filter, named
    ``repeats``, rejects a text that a document with a smaller id has too, in any part
    and whether or not that one is kept. ``labels`` has ``doc_id`` and the columns
    ``quality`` and ``toxic``, 1 for good and for toxic documents; others count as neither.

    Returns, per part, order and step: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing only
    its filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what
    its filter removes in all orders together.

    A null text is empty and a null part an empty string. Of rows that share the smallest
    id and a text, one isn't a repeat; a null id comes first. An empty table gives no rows.

    The text is read once and not shuffled: what crosses is a digest, an id and the part
    of each document. Copies are counted as all documents of a set less one for each
    distinct text, so that a text with very many copies needs no task of its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    filters = dict(quality_filters(content) if filters is None else filters)
    names = [*filters, repeats]
    if len(names) > _MOST_FILTERS or len({*names}) < len(names) or any(len(n) != 1 for n in names):
        raise ValueError(f"filters need different names of one letter, {_MOST_FILTERS} at most")
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    own = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(content, 256)).alias("digest"))

    is_one = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0))
    marked = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    rows = own.join(marked, "id", "left").fillna(0, ["good", "toxic"])

    alike = ["part", "mask", "good", "toxic"]
    # Copies of one text within a part fold into a row before the texts are compared.
    texts = rows.groupBy("digest", *alike).agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNotNull(), "id")).alias("first")).checkpoint()
    first = texts.groupBy("digest").agg(F.min(F.struct("first", *alike)).alias("own")).select("own.*", F.lit(1).alias("n"))
    repeat = 1 << len(filters)
    originals = first.select(*alike, "n").unionByName(first.select("part", (F.col("mask") + repeat).alias("mask"), "good", "toxic", (-F.col("n")).alias("n")))
    counted = texts.select("part", (F.col("mask") + repeat).alias("mask"), "good", "toxic", "n").unionByName(originals)
    sets = counted.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("sets"))
    return parts.mapInArrow(_reports(names), "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS))
