"""Incremental merges and streams: exactly-once results across runs and restarts.

The plot lines and metadata lines are made up for the tests.
"""

import datetime as dt
import os

import pytest

from lexiframe.functions import text as tx
from lexiframe.operators import cogroup as cg
from lexiframe.operators import counting, tokenize
from lexiframe.plans import incremental
from lexiframe.sources import documents, fs, tsv
from lexiframe.sources.lines import LINES_SCHEMA, read_lines
from lexiframe.streaming import jobs as streams

FILES = {
    "plots/dt=2026-01-01/a.txt": ["1\tThe cat. The END", "bad head", "2\tdog dog"],
    "plots/dt=2026-01-02/b.txt": ["1\tcat again", "3\tΑΣ.Β dog"],
    "plots/dt=2026-01-02/a-redelivered.txt": ["1\tThe cat. The END"],
}


def _frame(spark, name, lines, day):
    loaded = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    rows, offset = [], 0
    for line in lines:
        rows.append((name, offset, line, loaded))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _land(spark, landing, name, day):
    _frame(spark, name, FILES[name], day).coalesce(1).write.mode("append").parquet(landing)


def _all_lines(spark):
    out = None
    for i, (name, lines) in enumerate(FILES.items()):
        df = _frame(spark, name, lines, i + 1)
        out = df if out is None else out.unionByName(df)
    return out


def _expected_tf(spark):
    docs = documents.read_documents(_all_lines(spark), tx.NORMALIZED, "drop")
    return sorted(tuple(r) for r in counting.term_frequency(tokenize.tokenize_normalized(docs)).collect())


def _expected_wf(spark):
    docs = documents.read_documents(_all_lines(spark), tx.NORMALIZED, "drop")
    return sorted(tuple(r) for r in counting.count_by_word(tokenize.tokenize_normalized(docs)).collect())


def test_incremental_merges_each_file_once(spark, workdir):
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "table")
    names = list(FILES)
    _land(spark, landing, names[0], 1)
    incremental.merge_new_files(spark, landing, table, per_document=True)
    incremental.merge_new_files(spark, landing, table, per_document=True)
    _land(spark, landing, names[1], 2)
    _land(spark, landing, names[2], 3)
    incremental.merge_new_files(spark, landing, table, per_document=True)
    got = sorted(tuple(r) for r in incremental.stored_table(spark, table, True).select("word", "doc_id", "tf").collect())
    assert got == _expected_tf(spark)
    bad = incremental.quarantined_lines(spark, table).collect()
    assert [(r["file_name"], r["byte_offset"], r["line"]) for r in bad] == [(names[0], 19, "bad head")]


def test_each_merge_equals_counting_all_files(spark, workdir):
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "table")
    for i, name in enumerate(FILES):
        _land(spark, landing, name, i + 1)
        incremental.merge_new_files(spark, landing, table, per_document=True)
        got = sorted(tuple(r) for r in incremental.stored_table(spark, table, True).collect())
        docs = documents.read_documents(read_lines(spark, landing), tx.NORMALIZED, "drop")
        want = sorted(tuple(r) for r in counting.term_frequency(tokenize.tokenize_normalized(docs)).collect())
        assert got == want


def test_incremental_run_stopped_midway(spark, workdir, monkeypatch):
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "table")
    names = list(FILES)
    _land(spark, landing, names[0], 1)
    incremental.merge_new_files(spark, landing, table, per_document=False)
    _land(spark, landing, names[1], 2)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the counts are written")

    monkeypatch.setattr(documents, "malformed_document_lines", stop)
    with pytest.raises(Exception, match="stopped after the counts"):
        incremental.merge_new_files(spark, landing, table, per_document=False)
    monkeypatch.undo()
    _land(spark, landing, names[2], 3)
    incremental.merge_new_files(spark, landing, table, per_document=False)
    got = sorted(tuple(r) for r in incremental.stored_table(spark, table, False).select("word", "n").collect())
    assert got == _expected_wf(spark)


def test_a_table_belongs_to_one_checkpoint(spark, workdir):
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "table")
    _land(spark, landing, next(iter(FILES)), 1)
    streams.start_word_frequency(spark, landing, table, os.path.join(workdir, "one")).awaitTermination()
    with pytest.raises(Exception, match="another checkpoint"):
        streams.start_word_frequency(spark, landing, table, os.path.join(workdir, "two")).awaitTermination()


def test_lines_that_land_again_are_dropped_after_a_restart(spark, workdir):
    landing, output = os.path.join(workdir, "landing"), os.path.join(workdir, "lines")
    run = lambda: streams.start_drop_repeated_lines(spark, landing, output, os.path.join(workdir, "checkpoint")).awaitTermination()
    names = list(FILES)
    _land(spark, landing, names[0], 1)
    run()
    _land(spark, landing, names[1], 2)
    _land(spark, landing, names[2], 3)
    run()
    for day, name in enumerate((names[0], names[2]), 4):
        _land(spark, landing, name, day)
        run()
    _frame(spark, names[0], ["1\tthe cat. The END"], 5).write.mode("append").parquet(landing)
    run()
    expected = {(r.file_name.replace("-redelivered", ""), r.byte_offset, r.line) for r in _all_lines(spark).collect()}
    found = [tuple(r) for r in spark.read.parquet(output).select("original", "byte_offset", "line").collect()]
    assert {*found} == expected | {(names[0], 0, "1\tthe cat. The END")} and len(found) == len(expected) + 1


def test_stream_restart_neither_loses_nor_repeats(spark, workdir):
    landing = os.path.join(workdir, "landing")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "checkpoint")
    names = list(FILES)
    assert streams.current_total(spark, os.path.join(workdir, "total")).first()["n_words"] == 0
    _land(spark, landing, names[0], 1)
    streams.start_term_frequency(spark, landing, table, checkpoint).awaitTermination()
    _land(spark, landing, names[1], 2)
    _land(spark, landing, names[2], 3)
    streams.start_term_frequency(spark, landing, table, checkpoint).awaitTermination()
    streams.start_term_frequency(spark, landing, table, checkpoint).awaitTermination()
    got = streams.current_term_frequencies(spark, table)
    assert sorted(tuple(r) for r in got.select("word", "doc_id", "tf").collect()) == _expected_tf(spark)


def test_replayed_batch_is_skipped(spark, workdir):
    landing = os.path.join(workdir, "landing")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "checkpoint")
    for i, name in enumerate(FILES):
        _land(spark, landing, name, i + 1)
    streams.start_total_word_count(spark, landing, table, checkpoint).awaitTermination()
    # Forget that the last batch finished, as after a crash between publishing
    # the result and recording the batch: the restart replays it.
    commits = os.path.join(checkpoint, "commits")
    last = sorted(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)[-1]
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    streams.start_total_word_count(spark, landing, table, checkpoint).awaitTermination()
    docs = documents.read_documents(_all_lines(spark), tx.RAW, "drop")
    expected = counting.total_word_count(docs).first()["n_words"]
    assert streams.current_total(spark, table).first()["n_words"] == expected


def test_stream_cogroup_join(spark, make_lines, workdir):
    movies = ["10\tm\tAlpha\t1999", "9\tm\tBeta"]
    characters = ["10" + "\t" * 8 + "Zoe", "10" + "\t" * 8 + "Ann", "7" + "\t" * 8 + "Orphan", "short"]
    m_land, c_land = os.path.join(workdir, "m"), os.path.join(workdir, "c")
    make_lines(movies[:1], "m1").coalesce(1).write.mode("append").parquet(m_land)
    make_lines(characters[:2], "c1").coalesce(1).write.mode("append").parquet(c_land)
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "checkpoint")
    streams.start_cogroup_join(spark, m_land, c_land, table, checkpoint).awaitTermination()
    make_lines(movies[1:], "m2").coalesce(1).write.mode("append").parquet(m_land)
    make_lines(characters[2:], "c2").coalesce(1).write.mode("append").parquet(c_land)
    streams.start_cogroup_join(spark, m_land, c_land, table, checkpoint).awaitTermination()
    got = [tuple(r) for r in streams.current_cogroup_join(spark, table).collect()]
    batch = cg.cogroup_join(
        tsv.read_movie_titles(make_lines(movies), "drop"), tsv.read_character_actors(make_lines(characters), "drop")
    )
    assert got == sorted(tuple(r) for r in batch.collect())
    assert got == [("10", "Alpha,Ann,Zoe"), ("7", "Orphan"), ("9", "Beta")]
