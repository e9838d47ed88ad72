"""Approximate word statistics with bounded error.

* Vocabulary size: a HyperLogLog sketch (``hll_sketch_agg``), whose partial
  sketches merge map-side, so the shuffle is one small sketch per task.
* Word counts: a count-min sketch (Cormode and Muthukrishnan, 2005) built
  from built-in expressions. Each token adds 1 to one cell in each of
  ``depth`` rows of ``width`` cells; the cells are chosen by double hashing
  of one ``xxhash64``. A word's estimate is the minimum of its cells, never
  below its true count, and above it by more than ``e·N/width`` with
  probability at most ``exp(-depth)`` for a corpus of N tokens. The sketch
  has ``width·depth`` cells whatever the corpus size, so the shuffle that
  builds it is bounded by the parameters.
* Frequent words: the sketch finds candidates (its estimate never
  undercounts, so no frequent word is missed), and the few candidates are
  then counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiframe.operators.counting import count_by_word

# Shape of the sketch, used only to pick heavy-hitter candidates, which are then
# counted exactly; its shape changes how many candidates survive, not the result.
CANDIDATE_WIDTH = 4096
CANDIDATE_DEPTH = 2


# HyperLogLog sketch size: 2^14 buckets, a relative standard error near 0.8%.
HLL_LG_K = 14


def vocabulary_size(tokens: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct words as ``n_distinct double``; 0 when empty.

    A DataSketches HyperLogLog sketch per task, merged map-side; only one
    sketch of ``2^lg_k`` buckets per task crosses the shuffle.
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return tokens.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_distinct"))


def _cells(word: Column, width: int, depth: int) -> list[Column]:
    """The sketch cell of ``word`` in each row, as absolute cell numbers."""
    h = F.xxhash64(word)
    h1 = F.shiftrightunsigned(h, 32)
    h2 = F.pmod(h, F.lit(1 << 32)).bitwiseOR(F.lit(1))
    return [F.pmod(h1 + F.lit(i) * h2, F.lit(width)) + F.lit(i * width) for i in range(depth)]


def count_min_sketch(tokens: DataFrame, width: int = CANDIDATE_WIDTH, depth: int = CANDIDATE_DEPTH) -> DataFrame:
    """Sketch cells with their counts: ``(cell bigint, n bigint)``, at most width·depth rows."""
    cells = F.array(*_cells(F.col("word"), width, depth))
    return (
        tokens.select(F.explode(cells).alias("cell"))
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_words(
    tokens: DataFrame,
    share: float = 0.01,
    width: int = CANDIDATE_WIDTH,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Pass one builds a small count-min sketch; its first row sums to the
    token total N. A word's estimate reaches ``share·N`` only if each of its
    cells does, and each row has at most ``1/share`` such heavy cells. Pass
    two keeps the tokens whose cells are all heavy (an estimate never
    undercounts, so every frequent word survives) and counts those exactly.
    The reported ``n_estimate`` is therefore exact, and only words truly at
    or above the threshold are reported. Only the sketch, bounded by its
    shape, reaches the driver; the heavy cells go back as small sets.
    """
    sketch = {row["cell"]: row["n"] for row in count_min_sketch(tokens, width, depth).collect()}
    total = sum(n for cell, n in sketch.items() if cell < width)
    if total == 0:
        return tokens.sparkSession.createDataFrame([], "word string, n_estimate bigint")
    threshold = math.ceil(share * total)
    heavy = [[c for c, n in sketch.items() if i * width <= c < (i + 1) * width and n >= threshold] for i in range(depth)]
    keep = F.lit(True)
    for cell, cells in zip(_cells(F.col("word"), width, depth), heavy):
        keep = keep & cell.isin(cells) if cells else F.lit(False)
    return (
        count_by_word(tokens.where(keep))
        .where(F.col("n") >= threshold)
        .select("word", F.col("n").alias("n_estimate"))
    )
