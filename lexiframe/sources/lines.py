"""Landed line tables.

Every input arrives as raw text lines landed from delimited files, one row
per line, with the file it came from and the line's byte offset in it::

    file_name string, byte_offset bigint, line string, loaded_at timestamp

``(file_name, byte_offset)`` fixes a row; a row stored twice is a copy. The
readers below apply this schema explicitly instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def read_lines(spark: SparkSession, *paths: str, min_partitions: int | None = None) -> DataFrame:
    """Read landed line tables stored as Parquet, with the explicit schema.

    With ``min_partitions`` the rows are first spread round-robin over that many
    tasks, which helps a table held in a few large row groups. It shuffles the
    whole table, so it is off unless asked for.
    """
    df = spark.read.schema(LINES_SCHEMA).parquet(*paths)
    return df.repartition(min_partitions) if min_partitions else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited UTF-8 text files into the landed-line schema, large ones in splits.

    LF, CR and CR LF each end a line. ``byte_offset`` counts the bytes of the
    file before the line and ``loaded_at`` is the file's modification time. A
    byte-order mark stays part of the first line.

    Each split adds up the bytes of its own lines; a split's first offset is the
    sum over the splits before it, of which there is one small row each. The
    files are scanned twice for this.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "value",
        (F.octet_length("value") + 1).cast("long").alias("n_bytes"),
    )
    splits = raw.groupBy("file", "file_size", "split").agg(F.sum("n_bytes").alias("n_bytes"))
    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader strips a byte-order mark; then the lines hold fewer bytes than the file.
    marked = F.sum("n_bytes").over(in_file) < F.col("file_size")
    splits = splits.select("file", "split", F.coalesce(F.sum("n_bytes").over(earlier), F.lit(0)).alias("base"), marked.alias("marked"))

    before = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = raw.withColumn("within", F.coalesce(F.sum("n_bytes").over(before), F.lit(0))).join(splits, ["file", "split"], "left")
    base = F.coalesce("base", F.raise_error(F.lit("the files were split differently in the second scan; read them again")).cast("long"))
    at = base + F.col("within")
    starts = F.col("marked") & (at == 0)
    placed = placed.select(
        "file",
        "loaded_at",
        F.when(F.col("marked") & ~starts, at + 3).otherwise(at).alias("at"),
        F.split(F.regexp_replace(F.when(starts, F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")), "\r\\z", ""), "\r", -1).alias("pieces"),
    )
    ahead = F.aggregate(F.slice("pieces", 1, F.col("pos")), F.lit(0).cast("long"), lambda n, piece: n + F.octet_length(piece) + 1)
    return placed.select("file", "loaded_at", "at", "pieces", F.posexplode("pieces").alias("pos", "line")).select(
        F.col("file").alias("file_name"), (F.col("at") + ahead).alias("byte_offset"), "line", "loaded_at"
    )


def open_lines(spark: SparkSession, path: str, fmt: str = "parquet", min_partitions: int | None = None) -> DataFrame:
    """Landed lines from a Parquet line table (``fmt='parquet'``) or raw text files (``'text'``).

    With ``min_partitions`` the lines are spread round-robin over that many tasks.
    """
    if fmt == "parquet":
        return read_lines(spark, path, min_partitions=min_partitions)
    if fmt == "text":
        lines = read_text_lines(spark, path)
        return lines.repartition(min_partitions) if min_partitions else lines
    raise ValueError("fmt must be 'parquet' or 'text'")
