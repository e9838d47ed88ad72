"""Files that were delivered again under another name.

A redelivery is named like its original with ``-redelivered`` before the final
``.txt`` and holds the original's first lines, possibly all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENDING = "-redelivered\\.txt$"


def original_name(file_name: Column | str) -> Column:
    """The name of the file that a redelivery repeats; other names stay as they are."""
    return F.regexp_replace(file_name, _ENDING, ".txt")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """``(file_name, original, n_rows)`` of the files that only repeat another's beginning.

    Lines are compared one by one, spread by file and offset, so neither file is
    gathered anywhere. ``n_rows`` counts rows stored twice twice.
    """
    place = ["file_name", "byte_offset", "line"]
    copies = lines.where(F.col("file_name").rlike(_ENDING)).groupBy(*place).agg(F.count("*").alias("n"))
    files = copies.groupBy("file_name").agg(F.max("byte_offset").alias("last"), F.sum("n").alias("n_rows"))
    files = files.withColumn("original", original_name("file_name"))

    wanted = files.select(F.col("file_name").alias("copy"), "original", "last")
    matches = (F.col("file_name") == F.col("original")) & (F.col("byte_offset") <= F.col("last"))
    originals = lines.select(*place).join(wanted, matches).select(F.col("copy").alias("file_name"), "byte_offset", "line")

    sides = copies.select(*place, F.lit(1).alias("side")).union(originals.select(*place, F.lit(2)))
    compared = sides.groupBy(*place).agg((F.min("side") != F.max("side")).alias("in_both"))
    same = compared.groupBy("file_name").agg(F.bool_and("in_both").alias("same")).where("same")
    return files.join(same, "file_name").select("file_name", "original", "n_rows")


def drop_redelivered_lines(lines: DataFrame) -> DataFrame:
    """Every row once, without the files of :func:`redelivered_files`; columns as given."""
    return lines.join(redelivered_files(lines).select("file_name"), "file_name", "left_anti").select(lines.columns).distinct()
