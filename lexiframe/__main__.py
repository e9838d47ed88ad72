"""Command-line entry points for the batch jobs and merges.

Examples::

    python -m lexiframe word-frequency PLOT_LINES OUTPUT [--stop-list STOP] [--quarantine DIR]
    python -m lexiframe inverted-index PLOT_LINES OUTPUT [--stop-list STOP] [--quarantine DIR]
    python -m lexiframe total-word-count PLOT_LINES OUTPUT [--quarantine DIR]
    python -m lexiframe cogroup-join MOVIE_LINES CHARACTER_LINES OUTPUT [--quarantine DIR]
    python -m lexiframe resume-word-frequency SAVED_COUNTS OUTPUT
    python -m lexiframe resume-inverted-index SAVED_TERM_FREQUENCIES OUTPUT
    python -m lexiframe document-keywords PLOT_LINES STOP_LIST OUTPUT [--stop-text] [--quarantine DIR]
    python -m lexiframe clean-lines LANDED OUTPUT
    python -m lexiframe movie-catalog MOVIE_LINES OUTPUT [--quarantine DIR]
    python -m lexiframe build-index PLOT_LINES INDEX [--quarantine DIR]
    python -m lexiframe search INDEX PHRASE [PHRASE ...] [--exact]
    python -m lexiframe learn-genres PLOT_LINES MOVIE_LINES MODEL
    python -m lexiframe merge-new-files LANDING TABLE [--per-document]
    python -m lexiframe stream-word-frequency LANDING TABLE CHECKPOINT [--stop-list STOP] [--every 1 minute]
    python -m lexiframe stream-term-frequency LANDING TABLE CHECKPOINT [--every ...]
    python -m lexiframe stream-total-word-count LANDING TABLE CHECKPOINT [--every ...]
    python -m lexiframe stream-cogroup-join MOVIE_LANDING CHARACTER_LANDING TABLE CHECKPOINT [--every ...]

Inputs are Parquet datasets of landed lines, or raw text files with ``--text``
(before the job name). Outputs are text folders and
are replaced; an output that equals or contains an input is refused.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m lexiframe")
    p.add_argument("--text", action="store_true", help="inputs are raw text files, not Parquet line tables")
    sub = p.add_subparsers(dest="job", required=True)
    helps = {
        "word-frequency": "word TAB n lines, most frequent first",
        "inverted-index": "word TAB id,tf id,tf ... lines, by word",
        "resume-word-frequency": "rank saved word TAB n counts",
        "resume-inverted-index": "gather saved word TAB id TAB tf lines into the index",
    }
    for name in ("word-frequency", "inverted-index"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("plot_lines")
        s.add_argument("output")
        s.add_argument("--stop-list")
        s.add_argument("--stop-text", action="store_true", help="the stop list is a raw text file, whatever the corpus is")
        s.add_argument("--quarantine")
        s.add_argument("--single-file", action="store_true", help="write one sorted file")
    s = sub.add_parser("total-word-count", help="the raw token total as one line")
    s.add_argument("plot_lines")
    s.add_argument("output")
    s.add_argument("--quarantine")
    s = sub.add_parser("cogroup-join", help="key TAB titles,actor names lines, by key")
    s.add_argument("movie_lines")
    s.add_argument("character_lines")
    s.add_argument("output")
    s.add_argument("--quarantine")
    s.add_argument("--single-file", action="store_true", help="write one sorted file")
    s = sub.add_parser("document-keywords", help="the ten most telling words of every document, as Parquet")
    for name in ("plot_lines", "stop_list", "output"):
        s.add_argument(name)
    s.add_argument("--stop-text", action="store_true", help="the stop list is a raw text file, whatever the corpus is")
    s.add_argument("--quarantine")
    s = sub.add_parser("clean-lines", help="a landed table without repeated rows and redelivered files, as Parquet")
    s.add_argument("landed")
    s.add_argument("output")
    s = sub.add_parser("movie-catalog", help="one typed record per movie, as Parquet")
    s.add_argument("movie_lines")
    s.add_argument("output")
    s.add_argument("--quarantine")
    s = sub.add_parser("build-index", help="save a word index with positions")
    s.add_argument("plot_lines")
    s.add_argument("index")
    s.add_argument("--quarantine")
    s = sub.add_parser("search", help="print the best documents for each phrase")
    s.add_argument("index")
    s.add_argument("phrases", nargs="+")
    s.add_argument("--exact", action="store_true", help="only documents that hold a phrase word for word")
    s.add_argument("--most", type=int, default=10, help="documents printed for each phrase")
    s = sub.add_parser("learn-genres", help="save a genre model and print its log loss on every fifth document")
    for name in ("plot_lines", "movie_lines", "model"):
        s.add_argument(name)
    for name in ("resume-word-frequency", "resume-inverted-index"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("saved")
        s.add_argument("output")
        s.add_argument("--single-file", action="store_true", help="write one sorted file")
    for name in ("stream-word-frequency", "stream-term-frequency", "stream-total-word-count", "stream-cogroup-join"):
        s = sub.add_parser(name, help="without --every, process what has landed and stop")
        if name == "stream-cogroup-join":
            s.add_argument("movie_landing")
            s.add_argument("character_landing")
        else:
            s.add_argument("landing")
        s.add_argument("table")
        s.add_argument("checkpoint")
        s.add_argument("--every", help="trigger interval, e.g. '1 minute'; runs until stopped")
        s.add_argument("--max-files", type=int, default=1)
        if name == "stream-word-frequency":
            s.add_argument("--stop-list")
    s = sub.add_parser("merge-new-files", help="add the counts of files not merged yet to a stored table")
    s.add_argument("landing")
    s.add_argument("table")
    s.add_argument("--per-document", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from lexiframe.operators import ranking, word_index
    from lexiframe.plans import incremental, jobs

    spark = SparkSession.builder.appName(f"lexiframe {args.job}").getOrCreate()
    fmt = "text" if args.text else "parquet"
    stop_fmt = "text" if getattr(args, "stop_text", False) else None
    if args.job == "word-frequency":
        jobs.run_word_frequency(
            spark, args.plot_lines, args.output, args.stop_list, args.quarantine, fmt, args.single_file, stop_fmt
        )
    elif args.job == "inverted-index":
        jobs.run_inverted_index(
            spark, args.plot_lines, args.output, args.stop_list, args.quarantine, fmt, args.single_file, stop_fmt
        )
    elif args.job == "total-word-count":
        jobs.run_total_word_count(spark, args.plot_lines, args.output, args.quarantine, fmt)
    elif args.job == "cogroup-join":
        jobs.run_cogroup_join(
            spark, args.movie_lines, args.character_lines, args.output, args.quarantine, fmt, args.single_file
        )
    elif args.job == "document-keywords":
        jobs.run_document_keywords(spark, args.plot_lines, args.stop_list, args.output, args.quarantine, fmt, stop_fmt)
    elif args.job == "clean-lines":
        jobs.run_clean_lines(spark, args.landed, args.output, fmt)
    elif args.job == "movie-catalog":
        jobs.run_movie_catalog(spark, args.movie_lines, args.output, args.quarantine, fmt)
    elif args.job == "build-index":
        jobs.run_word_index(spark, args.plot_lines, args.index, args.quarantine, fmt)
    elif args.job == "search":
        find = word_index.find_phrases if args.exact else word_index.search_index
        found = find(spark, args.index, args.phrases).toDF("phrase", "doc_id", "score")
        for row in ranking.top_per_group(found, "phrase", [F.desc("score"), "doc_id"], args.most).orderBy("phrase", "rank").collect():
            print(row.phrase, row.doc_id, row.score, sep="\t")
    elif args.job == "learn-genres":
        print(jobs.run_genre_model(spark, args.plot_lines, args.movie_lines, args.model, fmt))
    elif args.job == "resume-word-frequency":
        jobs.resume_word_frequency(spark, args.saved, args.output, single_file=args.single_file)
    elif args.job == "resume-inverted-index":
        jobs.resume_inverted_index(spark, args.saved, args.output, single_file=args.single_file)
    elif args.job.startswith("stream-"):
        from lexiframe.streaming import jobs as streams

        timing = {"max_files": args.max_files, "available_now": not args.every, "processing_time": args.every}
        if args.job == "stream-word-frequency":
            query = streams.start_word_frequency(
                spark, args.landing, args.table, args.checkpoint, stop_list=args.stop_list, **timing
            )
        elif args.job == "stream-term-frequency":
            query = streams.start_term_frequency(spark, args.landing, args.table, args.checkpoint, **timing)
        elif args.job == "stream-total-word-count":
            query = streams.start_total_word_count(spark, args.landing, args.table, args.checkpoint, **timing)
        else:
            query = streams.start_cogroup_join(
                spark, args.movie_landing, args.character_landing, args.table, args.checkpoint, **timing
            )
        query.awaitTermination()
    elif args.job == "merge-new-files":
        incremental.merge_new_files(spark, args.landing, args.table, args.per_document)
    return 0


if __name__ == "__main__":
    sys.exit(main())
