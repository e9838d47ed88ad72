"""Text sinks: ``key TAB value`` lines, replacing the output folder.

Output is never quoted or escaped. Before anything is written the output
location is checked: it must be non-empty and must neither equal nor
contain any input of the DataFrame, because overwriting deletes the folder
first and would take the inputs with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiframe.sources import fs


def _place(uri: str) -> str:
    """A qualified location without URI encoding, so that equal places compare equal."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}".rstrip("/")


def check_output_location(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Refuse an empty output path or one that equals or contains an input.

    ``inputs`` adds locations the plan does not show, such as a folder the
    caller read through another DataFrame.
    """
    if path is None or not str(path).strip():
        raise ValueError("output location is empty")
    spark = df.sparkSession
    out = _place(fs.qualify(spark, path))
    for src in {*map(_place, df.inputFiles()), *(_place(fs.qualify(spark, item)) for item in inputs)}:
        if src == out or src.startswith(out + "/"):
            raise ValueError(f"output location {path!r} equals or contains the input {src!r}")


def as_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` column: the given columns as text joined by tabs."""
    cols = list(columns or df.columns)
    return df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("line"))


def write_results(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
    columns: Sequence[str] | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``df`` as tab-separated text lines, replacing ``path``.

    With ``order_by`` the lines are totally ordered: part files read in name
    order give the sorted sequence. Without it the rows are written in their
    partition order, so a DataFrame that is already range-partitioned and
    sorted within partitions stays sorted across part files.
    ``single_file=True`` writes one file, which puts the final sort in one
    task; without it the sort is a parallel range-partitioned sort and
    several part files are written.
    """
    check_output_location(df, path, inputs)
    order = list(order_by)
    if single_file:
        out = df.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
    as_lines(out, columns).write.mode("overwrite").text(path)


def write_number(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Write a one-row, one-column result as a single text line."""
    check_output_location(df, path, inputs)
    as_lines(df.coalesce(1)).write.mode("overwrite").text(path)
