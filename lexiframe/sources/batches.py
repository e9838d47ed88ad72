"""Results that a stream adds to, one Parquet folder for each of its batches.

A batch's rows lie under ``<part>/stream=<id>/batch=<number>``. Spark hands a batch that
was interrupted to the stream once more, with the same number and the same input; it
replaces its folder then, so every input counts once. Readers combine the rows of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiframe.sources import fs


def write_batch(rows: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Write one batch's rows of a part of the result, replacing what an earlier try left.

    To be called from ``foreachBatch``. A result belongs to one stream: another one, started
    with another checkpoint, would count the same files again and is refused.
    """
    spark = rows.sparkSession
    stream = f"stream={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    if {*fs.list_names(spark, f"{root}/{part}")} - {stream, "_SUCCESS"}:
        raise RuntimeError(f"{root} holds results of another checkpoint; start a new table or use that checkpoint")
    rows.write.mode("overwrite").parquet(f"{root}/{part}/{stream}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """The rows of all batches; none before the first."""
    empty = spark.createDataFrame([], schema)
    if not fs.exists(spark, f"{root}/{part}"):
        return empty
    return spark.read.schema(schema).parquet(f"{root}/{part}").select(empty.columns)
