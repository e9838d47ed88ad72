"""Removal of a site's boilerplate lines by how many of its pages repeat them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _line_key(line):
    return F.xxhash64(F.trim(line))


def drop_boilerplate_lines(
    documents: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """Drop lines found on more than ``max_share`` of their site's pages.

    A site's pages are its distinct texts, so that copies of one page don't turn
    its lines into boilerplate, and a line must stand on at least ``min_pages``
    of them. The default share lies well below that of a header or footer which
    only some of a site's pages carry. Lines are compared without outer spaces;
    blank lines stay.

    Returns every input row with its columns, the text without those lines, and
    ``n_lines_dropped`` (a column of that name is replaced). A text that loses
    all its lines is empty. Null texts, and rows without a site, stay as they are.

    Only hashes of lines are shuffled to count them, after each task has folded
    its own. The pages that hold boilerplate are then joined by site and text
    hash, where one row stands for all copies of a page.
    """
    documents = documents.drop("n_lines_dropped")
    own = F.xxhash64(text)
    lines = documents.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("_site"), own.alias("_page"), F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _line_key))).alias("_line")
    )
    on_pages = lines.where(F.col("_line") != F.xxhash64(F.lit(""))).distinct()
    pages = documents.where(F.col(text).isNotNull()).select(F.col(site).alias("_site"), own.alias("_page")).distinct().groupBy("_site").count()
    frequent = on_pages.groupBy("_site", "_line").agg(F.count("*").alias("_pages")).where(F.col("_pages") >= min_pages)
    boilerplate = frequent.join(pages, "_site").where(F.col("_pages") > max_share * F.col("count")).select("_site", "_line")
    marked = on_pages.join(boilerplate, ["_site", "_line"]).groupBy("_site", "_page").agg(F.collect_list("_line").alias("_drop"))

    # Names that no column of the documents has.
    begin = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in documents.columns))
    at_site, at_page, drop = (begin + name for name in ("site", "page", "drop"))
    marked = marked.toDF(at_site, at_page, drop)
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(drop, _line_key(line)))
    joined = documents.join(marked, (F.col(site) == F.col(at_site)) & (own == F.col(at_page)), "left")
    dropped = F.when(F.col(drop).isNull(), 0).otherwise(F.size(split) - F.size(kept)).cast("long")
    return joined.select(
        *[F.when(F.col(drop).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(c) for c in documents.columns],
        dropped.alias("n_lines_dropped"),
    )
