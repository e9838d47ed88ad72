"""Jobs fail instead of losing input, set-aside lines or rows of a result table."""

import pytest
from pyspark.sql import functions as F

from lexiframe.functions import text as tx
from lexiframe.operators.counting import total_word_count
from lexiframe.plans import jobs
from lexiframe.sources import documents, sinks, tsv


def test_fail_mode_raises_whatever_is_used(spark, make_lines):
    lines = make_lines(["1\ta b", "bad x y z"])
    with pytest.raises(Exception, match="malformed document line"):
        total_word_count(documents.read_documents(lines)).collect()
    with pytest.raises(Exception, match="fewer than 3 fields"):
        tsv.read_movie_titles(lines).select("value").collect()


def test_saved_counts_never_replace_the_input(spark, make_lines, workdir):
    landing = f"{workdir}/in put"
    make_lines(["1\ta b"]).write.parquet(f"{landing}/plots")
    for saved in (landing, f"{landing}/plots"):
        with pytest.raises(ValueError, match="equals or contains"):
            jobs.save_word_counts(spark, f"{landing}/plots", saved_dir=saved)
    with pytest.raises(ValueError, match="equals or contains"):
        sinks.write_results(spark.read.parquet(f"{landing}/plots"), landing)
    assert spark.read.parquet(f"{landing}/plots").count() == 1


def test_quarantine_and_output_stay_apart(spark, make_lines, workdir):
    make_lines(["1\ta b", "bad"]).write.parquet(f"{workdir}/in")
    for run in (jobs.run_word_frequency, jobs.run_inverted_index, jobs.run_total_word_count):
        with pytest.raises(ValueError, match="overlaps"):
            run(spark, f"{workdir}/in", f"{workdir}/out", quarantine=f"{workdir}/out/bad")


def test_lower_case_ignores_the_locale_of_the_jvm(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        words = spark.createDataFrame([("ÉTITLE",), ("ΟΔΟΣ",)], "word string")
        assert [r[0] for r in words.select(tx.lower_token(F.col("word"))).collect()] == ["étitle", "οδος"]
    finally:
        locale.setDefault(before)
