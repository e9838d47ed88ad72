"""End-to-end jobs: text outputs, ordering across part files, guards, quarantine."""

import glob
import os

import pytest

from lexiframe.__main__ import main
from lexiframe.plans import catalog, jobs
from lexiframe.sources import counts, fs, sinks
from tests_support import read_part_lines, scratch_children
from test_golden import CHARACTERS, DOCUMENTS, MOVIES, STOPWORDS


@pytest.fixture()
def tables(make_lines, workdir):
    paths = {}
    for name, lines, file_name in [
        ("plot_lines", DOCUMENTS + ["abc broken head"], "plot.txt"),
        ("stop_list", STOPWORDS, "stop.txt"),
        ("movie_lines", MOVIES + ["short"], "movies.tsv"),
        ("character_lines", CHARACTERS, "characters.tsv"),
    ]:
        path = os.path.join(workdir, "in", f"{name}.parquet")
        make_lines(lines, file_name).write.parquet(path)
        paths[name] = path
    return paths


def test_word_frequency_job(spark, tables, workdir):
    out = os.path.join(workdir, "out", "wf")
    quarantine = os.path.join(workdir, "quarantine")
    before = scratch_children(spark, "word-counts")
    jobs.run_word_frequency(spark, tables["plot_lines"], out, stop_list=tables["stop_list"], quarantine=quarantine)
    assert read_part_lines(out)[:3] == ["dog\t3", "cat\t2", "a\t1"]
    assert scratch_children(spark, "word-counts") == before
    bad = spark.read.parquet(quarantine).collect()
    assert [(r["file_name"], r["line"], r["mode"]) for r in bad] == [("plot.txt", "abc broken head", "normalized")]


def test_total_and_index_and_join_jobs(spark, tables, workdir):
    jobs.run_total_word_count(spark, tables["plot_lines"], os.path.join(workdir, "total"))
    assert read_part_lines(os.path.join(workdir, "total")) == ["17"]
    jobs.run_inverted_index(spark, tables["plot_lines"], os.path.join(workdir, "index"))
    lines = read_part_lines(os.path.join(workdir, "index"))
    assert lines[2] == "dog\t9,2 10,1" and lines[-1] == "the\t9,1 10,2"
    jobs.run_inverted_index(spark, tables["plot_lines"], os.path.join(workdir, "index2"), stop_list=tables["stop_list"])
    assert not any(line.startswith("the\t") for line in read_part_lines(os.path.join(workdir, "index2")))
    quarantine = os.path.join(workdir, "short")
    jobs.run_cogroup_join(spark, tables["movie_lines"], tables["character_lines"], os.path.join(workdir, "join"), quarantine)
    assert read_part_lines(os.path.join(workdir, "join")) == [
        "007\tOrphan", "10\tAlpha, Part 2,Ann Lee,Ann Lee,Zoe Park", "30\tNo Cast", '9\t"Beta,,Bo Chen',
    ]
    short = spark.read.parquet(quarantine).collect()
    assert [(r["source"], r["line"], r["n_fields"]) for r in short] == [("movie", "short", 1)]


def test_output_guard(spark, tables, workdir):
    plot = tables["plot_lines"]
    with pytest.raises(ValueError):
        jobs.run_word_frequency(spark, plot, plot)
    with pytest.raises(ValueError):
        jobs.run_word_frequency(spark, plot, os.path.dirname(plot))
    with pytest.raises(ValueError):
        jobs.run_total_word_count(spark, plot, "")
    with pytest.raises(ValueError):
        jobs.run_word_frequency(spark, plot, os.path.join(workdir, "ok"), quarantine=os.path.join(plot, "bad"))
    assert spark.read.parquet(plot).count() == len(DOCUMENTS) + 1


def test_sorted_across_part_files(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.01"
    out = os.path.join(workdir, "ranked")
    # Keep small partitions apart so the ranking spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.run_word_frequency(spark, catalog.table_path(base, "plot_lines"), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    lines = read_part_lines(out)
    pairs = [(w, int(n)) for w, n in (line.rsplit("\t", 1) for line in lines)]
    assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0].encode("utf-8")))
    expected = [(r["word"], r["n"]) for r in catalog.word_frequency(spark, base).collect()]
    assert pairs == expected


def test_single_file_and_empty_path(spark, make_lines, workdir):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 2)], "word string, n long")
    out = os.path.join(workdir, "one")
    sinks.write_results(df, out, order_by=["word"], single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert read_part_lines(out) == ["a\t2", "b\t1", "c\t2"]
    with pytest.raises(ValueError):
        sinks.write_results(df, "  ")


def test_saved_counts_round_trip(spark, workdir):
    # Made-up words with a quote, a backslash and a leading space.
    rows = [('say "hi"', 3), ("back\\slash", 2), (" lead", 1)]
    path = os.path.join(workdir, "saved")
    counts.save_counts(spark.createDataFrame(rows, "word string, n long"), path)
    assert sorted(tuple(r) for r in counts.read_counts(spark, path).collect()) == sorted(rows)
    tf = [("w", 7, 2), ("w x", -1, 1)]
    path = os.path.join(workdir, "saved_tf")
    counts.save_counts(spark.createDataFrame(tf, "word string, doc_id long, tf long"), path)
    assert sorted(tuple(r) for r in counts.read_counts(spark, path, per_document=True).collect()) == sorted(tf)


def test_a_byte_order_mark_stays_part_of_its_word(spark, make_lines, workdir):
    """Each saved file begins with the word that holds the mark."""
    make_lines(["1\t\ufeffbom"]).write.parquet(f"{workdir}/plot_lines.parquet")
    assert [tuple(r) for r in catalog.read_counts(spark, workdir).collect()] == [("\ufeffbom", 1, 1)]
    assert [r.line for r in catalog.write_results(spark, workdir).collect()] == ["\ufeffbom\t1"]
    assert [tuple(r) for r in catalog.word_frequency_resume(spark, workdir).collect()] == [("\ufeffbom", 1)]
    assert [tuple(r) for r in catalog.inverted_index_resume(spark, workdir).collect()] == [("\ufeffbom", "1,1")]


def test_saved_counts_reject_bad_lines(spark, workdir):
    path = os.path.join(workdir, "broken")
    spark.createDataFrame([("no tab here",), ("w\tx",)], "value string").write.text(path)
    with pytest.raises(Exception, match="not a number"):
        counts.read_counts(spark, path).collect()


def test_resume_after_a_failed_final_stage(spark, tables, workdir):
    saved_dir = jobs.save_word_counts(spark, tables["plot_lines"])
    with pytest.raises(ValueError):
        jobs.resume_word_frequency(spark, saved_dir, "", remove_saved=True)
    assert fs.exists(spark, saved_dir)
    out = os.path.join(workdir, "resumed")
    jobs.resume_word_frequency(spark, saved_dir, out, remove_saved=True)
    assert read_part_lines(out)[:2] == ["dog\t3", "the\t3"]
    assert not fs.exists(spark, saved_dir)
    own = jobs.save_word_counts(spark, tables["plot_lines"], saved_dir=os.path.join(workdir, "own_counts"))
    with pytest.raises(ValueError, match="not made by this run"):
        jobs.resume_word_frequency(spark, own, out, remove_saved=True)
    assert fs.exists(spark, own)


def test_jobs_read_raw_text_files(spark, tables, workdir):
    text_dir = os.path.join(workdir, "text")
    os.makedirs(os.path.join(text_dir, "plots"))
    os.makedirs(os.path.join(text_dir, "stop"))
    with open(os.path.join(text_dir, "plots", "plot_summaries.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(DOCUMENTS + ["abc broken head"]) + "\r\n")
    with open(os.path.join(text_dir, "stop", "stop.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(STOPWORDS) + "\n")
    from_text, from_table = os.path.join(workdir, "wf_text"), os.path.join(workdir, "wf_table")
    jobs.run_word_frequency(
        spark, os.path.join(text_dir, "plots"), from_text, stop_list=os.path.join(text_dir, "stop"), fmt="text"
    )
    jobs.run_word_frequency(spark, tables["plot_lines"], from_table, stop_list=tables["stop_list"])
    assert read_part_lines(from_text) == read_part_lines(from_table)
    mixed = os.path.join(workdir, "wf_mixed")
    args = ["word-frequency", tables["plot_lines"], mixed, "--stop-list", os.path.join(text_dir, "stop"), "--stop-text"]
    assert main(args) == 0
    assert read_part_lines(mixed) == read_part_lines(from_table)
    quarantine = os.path.join(workdir, "bad_text")
    jobs.run_total_word_count(spark, os.path.join(text_dir, "plots"), os.path.join(workdir, "t"), quarantine, fmt="text")
    assert read_part_lines(os.path.join(workdir, "t")) == ["17"]
    bad = spark.read.parquet(quarantine).collect()
    offset = sum(len(line.encode("utf-8")) + 2 for line in DOCUMENTS)
    assert [(r["byte_offset"], r["line"]) for r in bad] == [(offset, "abc broken head")]


def test_command_line(spark, tables, workdir):
    out = os.path.join(workdir, "cli_index")
    assert main(["inverted-index", tables["plot_lines"], out, "--stop-list", tables["stop_list"]]) == 0
    assert read_part_lines(out)[0] == "a\t9,1"
    out = os.path.join(workdir, "cli_join")
    assert main(["cogroup-join", tables["movie_lines"], tables["character_lines"], out]) == 0
    assert read_part_lines(out)[0] == "007\tOrphan"


def test_search_from_the_command_line(spark, tables, workdir, capsys):
    index, bad = os.path.join(workdir, "index"), os.path.join(workdir, "bad")
    assert main(["build-index", tables["plot_lines"], index, "--quarantine", bad]) == 0
    assert main(["search", index, "the cat", "DOG", "--most", "1"]) == 0
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [["DOG", "9"], ["the cat", "10"]]
    assert main(["search", index, "the cat", "cat the", "--exact"]) == 0
    assert capsys.readouterr().out == "the cat\t10\t2\n"
    assert spark.read.parquet(bad).count() == 1
    with pytest.raises(ValueError, match="equals or contains"):
        main(["build-index", tables["plot_lines"], os.path.join(workdir, "in")])


def test_keywords_job_takes_a_plain_stop_list(spark, tables, workdir):
    stop, out, bad = (os.path.join(workdir, name) for name in ("stop", "keywords", "bad"))
    spark.createDataFrame([("dog",), ("the",)], "value string").write.text(stop)
    assert main(["document-keywords", tables["plot_lines"], stop, out, "--stop-text", "--quarantine", bad]) == 0
    found = spark.read.parquet(out)
    assert found.columns == ["doc_id", "rank", "word", "weight"]
    assert [tuple(r)[:3] for r in found.where("doc_id = 10").orderBy("rank").collect()] == [(10, 1, "cat"), (10, 2, "fast!"), (10, 3, "ran"), (10, 4, "sat")]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["abc broken head"]
    with pytest.raises(ValueError, match="equals or contains"):
        main(["document-keywords", tables["plot_lines"], stop, workdir, "--stop-text"])


def test_clean_lines_replace_the_landed_ones(spark, make_lines, workdir):
    landed, clean = os.path.join(workdir, "landed"), os.path.join(workdir, "clean", "plot_lines.parquet")
    lines = ["1\tthe cat", "2\tdog dog", "bad"]
    make_lines(lines, "a.txt").union(make_lines(lines[:2], "a-redelivered.txt")).union(make_lines(lines[:1], "a.txt")).write.parquet(landed)
    assert main(["clean-lines", landed, clean]) == 0
    assert [tuple(r) for r in catalog.word_frequency(spark, os.path.dirname(clean)).collect()] == [("dog", 2), ("cat", 1), ("the", 1)]
    assert spark.read.parquet(clean).schema == spark.read.parquet(landed).schema


def test_genre_model_reports_its_log_loss(spark, make_lines, workdir, capsys):
    """Invented movies: every third is a comedy with a wedding."""
    plots, metadata = os.path.join(workdir, "plots"), os.path.join(workdir, "movies")
    make_lines([f"{i}\t{'a ghost' if i % 3 else 'a wedding'} story" for i in range(100)]).write.parquet(plots)
    make_lines(["\t".join([str(i), *[""] * 7, '{"1": "%s"}' % ("Horror" if i % 3 else "Comedy")]) for i in range(100)]).write.parquet(metadata)
    assert main(["learn-genres", plots, metadata, os.path.join(workdir, "model")]) == 0
    assert 0 < float(capsys.readouterr().out) < 0.3


def test_ordered_outputs_span_part_files(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.01"
    # Keep small partitions apart so each output spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index_out, join_out = os.path.join(workdir, "index"), os.path.join(workdir, "join")
        jobs.run_inverted_index(spark, catalog.table_path(base, "plot_lines"), index_out)
        jobs.run_cogroup_join(
            spark, catalog.table_path(base, "movie_lines"), catalog.table_path(base, "character_lines"), join_out
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for out in (index_out, join_out):
        assert len(glob.glob(os.path.join(out, "part-*"))) > 1
        keys = [line.split("\t", 1)[0].encode("utf-8") for line in read_part_lines(out)]
        assert keys == sorted(keys) and len(keys) == len(set(keys))
    expected = [f"{r['word']}\t{r['postings']}" for r in catalog.inverted_index(spark, base).collect()]
    assert read_part_lines(index_out) == expected


def test_single_file_jobs(spark, tables, workdir):
    from lexiframe.__main__ import main

    for job, args in [
        ("word-frequency", [tables["plot_lines"]]),
        ("inverted-index", [tables["plot_lines"]]),
        ("cogroup-join", [tables["movie_lines"], tables["character_lines"]]),
    ]:
        many, one = os.path.join(workdir, job + "-many"), os.path.join(workdir, job + "-one")
        assert main([job, *args, many]) == 0
        assert main([job, *args, one, "--single-file"]) == 0
        assert len(glob.glob(os.path.join(one, "part-*"))) == 1
        assert read_part_lines(one) == read_part_lines(many)
