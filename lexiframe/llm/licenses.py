"""License scan: a set-similarity join of text blocks with license templates.

A block is a window of a text's words, twice as long as the template and
overlapping the next by half, so that every run of the template's length lies
whole in one. It matches when it holds at least the template's share of its
distinct words. Words are ordered by how often the corpus has them. A matching
block must then hold one of the template's few rarest words (prefix filter), be
long enough (length filter), and hold enough of the words from the first
matching one on (positional filter); only blocks that pass are counted out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices
from lexiframe.llm.shingles import word_hashes, word_spans

_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Template:
    """``words`` to look for; an ``exact`` template must stand in the text word for word."""

    label: str
    words: str
    share: float = 0.85
    exact: bool = False


#: Phrases that name a license or reserve rights, with their labels.
PHRASES = [
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
]

#: Sentences from the notices of common licenses, with the licenses' names.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work"),
    Template("gpl", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
]


@dataclass
class _Set:
    """A template as word numbers: the sequence, and the distinct ones with the rarest first."""

    template: Template
    sequence: np.ndarray
    rarest: np.ndarray
    needed: int
    in_prefix: np.ndarray = field(repr=False)


def _numbered(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the sorted vocabulary, or its length for other words."""
    words = word_hashes(data, starts, stops)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return word_hashes(data, *word_spans(data, np.array([0, len(data)]), _IS_GAP))


def _word_counts(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, ends in byte_slices(batch.column(0)):
                total += np.bincount(_numbered(data, *word_spans(data, ends, _IS_GAP), vocabulary), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total[:-1])], names=["word", "n"])

    return run


def _sets(templates: list[Template], vocabulary: np.ndarray, counts: np.ndarray) -> list[_Set]:
    rank, sets = np.argsort(np.argsort(counts, kind="stable")), []
    for template in templates:
        sequence = np.searchsorted(vocabulary, _hashes(template.words))
        rarest = np.array(sorted(set(sequence.tolist()), key=lambda w: rank[w]))
        needed = ceil(template.share * len(rarest) - 1e-9)
        in_prefix = np.zeros(len(vocabulary) + 1, bool)
        in_prefix[rarest[: len(rarest) - needed + 1]] = True
        sets.append(_Set(template, sequence, rarest, needed, in_prefix))
    return sets


def _matches(words: np.ndarray, first: np.ndarray, last: np.ndarray, candidates: np.ndarray, wanted: _Set) -> Iterator[tuple[int, int, int, int]]:
    """``(text, start, stop, shared)`` of the blocks around candidate words that match a template.

    ``first`` and ``last`` bound the text of each candidate, in words.
    """
    step = len(wanted.sequence)
    number = (candidates - first) // step
    blocks = np.unique(np.concatenate([np.stack((first, last, k), 1)[k >= 0] for k in (number, number - 1)]), axis=0)
    for begin, end, k in blocks.tolist():
        start, stop = begin + k * step, min(begin + (k + 2) * step, end)
        if stop - start < wanted.needed:
            continue
        block = words[start:stop]
        held = [(block == w).any() for w in wanted.rarest[: len(wanted.rarest) - wanted.needed + 1]]
        at = held.index(True)
        if len(wanted.rarest) - at < wanted.needed:
            continue
        shared = int(np.isin(wanted.rarest, block).sum())
        if shared >= wanted.needed:
            yield begin, start, stop, shared


def scan_licenses(documents: DataFrame, phrases: list[Template] | None = None, notices: list[Template] | None = None, text: str = "text") -> DataFrame:
    """Replace each text by what the templates find in all of it.

    Words are runs of digits, letters a-z (A-Z count as such) and characters
    beyond ASCII. Adds ``n_words``; ``phrase_starts``, the word positions where an
    exact phrase stands, in order; ``phrase_labels`` and ``labels`` (those of all
    templates), distinct and sorted; and ``score``, the largest share of a
    matching template's words that a block holds. Null, empty and
    unmatched texts have no labels and score 0. All rows stay; columns named like
    the new ones are replaced.
    """
    templates = [*(PHRASES if phrases is None else phrases), *(NOTICES if notices is None else notices)]
    vocabulary = np.unique(np.concatenate([_hashes(t.words) for t in templates]))
    counted = documents.select(text).mapInArrow(_word_counts(vocabulary), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[counted["word"]] = counted["n"]
    sets = _sets(templates, vocabulary, counts)

    added = {"n_words": "bigint", "phrase_starts": "array<bigint>", "phrase_labels": "array<string>", "labels": "array<string>", "score": "double"}
    documents = documents.drop(*added)
    rest = [f for f in documents.schema.fields if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"{k} {v}" for k, v in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, starts_found, exact, labels = [], {}, {}, {}
            score = np.zeros(len(batch))
            for row, data, ends in byte_slices(batch.column(text)):
                starts, stops = word_spans(data, ends, _IS_GAP)
                words, bounds = _numbered(data, starts, stops, vocabulary), np.searchsorted(starts, ends)
                n_words.append(np.diff(bounds))
                for wanted in sets:
                    candidates = np.flatnonzero(wanted.in_prefix[words])
                    if not len(candidates):
                        continue
                    of = np.searchsorted(bounds, candidates, "right") - 1
                    for begin, start, stop, shared in _matches(words, bounds[of], bounds[of + 1], candidates, wanted):
                        doc = row + int(np.searchsorted(bounds, begin, "right")) - 1
                        if wanted.template.exact:
                            n = len(wanted.sequence)
                            windows = np.lib.stride_tricks.sliding_window_view(words[start:stop], n) if stop - start >= n else np.empty((0, n))
                            places = np.flatnonzero((windows == wanted.sequence).all(axis=1)) + start - begin
                            if not len(places):
                                continue
                            starts_found.setdefault(doc, set()).update((int(p), wanted.template.label) for p in places)
                            exact.setdefault(doc, set()).add(wanted.template.label)
                        labels.setdefault(doc, set()).add(wanted.template.label)
                        score[doc] = max(score[doc], shared / len(wanted.rarest))
            rows = range(len(batch))
            columns = [
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array([[p for p, _ in sorted(starts_found.get(i, ()))] for i in rows], pa.list_(pa.int64())),
                pa.array([sorted(exact.get(i, ())) for i in rows], pa.list_(pa.string())),
                pa.array([sorted(labels.get(i, ())) for i in rows], pa.list_(pa.string())),
                pa.array(score),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *columns], names=[*(f.name for f in rest), *added])

    return documents.mapInArrow(run, schema)
