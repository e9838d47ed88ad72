"""Weights, redeliveries and text files on small cases worked out by hand.

All lines and names below are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F
from lexiframe.plans import catalog, incremental
from lexiframe.sources import redeliveries
from lexiframe.sources.lines import read_text_lines


def test_counts_of_names(spark, make_lines, workdir):
    tabs = "\t" * 5
    lines = [f"1\t\t\tAnn-Lee{tabs}Zoe", f"1\t\t\tLEE{tabs}Zoe", f"01\t\t\t{tabs}Zoe", f"2\t\t\tBo{tabs}", "3\t\t\tBo", "4\t"]
    make_lines(lines).write.parquet(f"{workdir}/character_lines.parquet")
    assert [tuple(r) for r in catalog.character_name_frequency(spark, workdir).collect()] == [("bo", 2), ("lee", 2), ("ann", 1)]
    assert [tuple(r) for r in catalog.actor_movie_counts(spark, workdir).collect()] == [("Zoe", 2), ("", 1)]


def test_redelivered_files(make_lines):
    original = make_lines(["1\ta", "2\tb", "3\tc"], "p/x.txt")
    again = make_lines(["1\ta", "2\tb"], "p/x-redelivered.txt")
    other = make_lines(["1\ta", "2\tB"], "p/y-redelivered.txt").union(make_lines(["1\ta", "2\tb"], "p/y.txt"))
    gap = make_lines(["1\ta", "2\tb", "3\tc"], "p/z-redelivered.txt").where("byte_offset <> 4").union(make_lines(["1\ta", "2\tb", "3\tc"], "p/z.txt"))
    alone = make_lines(["1\ta"], "p/w-redelivered.txt")
    lines = original.union(again).union(again.limit(1)).union(other).union(gap).union(alone)
    assert [tuple(r) for r in redeliveries.redelivered_files(lines).collect()] == [("p/x-redelivered.txt", "p/x.txt", 3)]
    kept = redeliveries.drop_redelivered_lines(lines)
    assert kept.columns == lines.columns and kept.count() == 3 + 4 + 5 + 1


@pytest.mark.parametrize("split", ["7", "64", "128m"])
def test_text_files_read_in_splits(spark, workdir, split):
    texts = {"lf": "1\ta\n\nébc\n  d", "crlf": "\ufeff1\ta\r\n\r\nx\r\n", "cr": "a\rb\r\rc\r", "mark": "\ufeffé b\nc", "long": "".join(f"{i}\tline {i}\n" for i in range(60)), "empty": ""}
    expected = set()
    for name, text in texts.items():
        with open(os.path.join(workdir, f"{name} 1.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        at = 0
        for line in text.splitlines(keepends=True):
            expected.add((name, at, line.rstrip("\r\n")))
            at += len(line.encode())
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        name = F.regexp_extract("file_name", "([a-z]+)%201.txt", 1)
        rows = read_text_lines(spark, workdir).select(name, "byte_offset", "line").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_second_merge_reads_only_new_files(spark, make_lines, workdir):
    landing, table = f"{workdir}/landing here", f"{workdir}/table"
    make_lines(["1\ta"], "a.txt").coalesce(1).write.parquet(landing)
    incremental.merge_new_files(spark, landing, table, per_document=False)
    make_lines(["1\ta b"], "b.txt").coalesce(1).write.mode("append").parquet(landing)
    incremental.merge_new_files(spark, landing, table, per_document=False)
    incremental.merge_new_files(spark, landing, table, per_document=False)
    runs = {tuple(r) for r in spark.read.parquet(f"{table}/data").select("batch", "word", "n").collect()}
    assert runs == {(0, "a", 1), (1, "a", 1), (1, "b", 1)}
    assert {tuple(r) for r in incremental.stored_table(spark, table, False).collect()} == {("a", 2), ("b", 1)}
