"""The queries' result columns against plain versions of their rules, over a whole table with odd rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import pytest

from lexiframe.llm import pii, queries

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def documents(folder):
    return duckdb.sql(f"SELECT doc_id, text, lang FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_personal_data(spark, folder, documents):
    found = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert len(found) == len(documents)
    for doc, text, _ in documents:
        spans = []
        for place, (kind, expression) in enumerate(KINDS.items()):
            for m in re.finditer(expression, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"ip": lambda: all(int(x) < 256 for x in m[0].split(".")), "card": lambda: pii.is_card(digits), "phone": lambda: 9 <= len(digits) <= 15}
                if kind == "email" or fits[kind]():
                    spans.append((m.start(), place, kind, m.end()))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = found[doc]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[2] == k for s in spans) for k in KINDS]
        assert row.base_sha256 == sha256(",".join(listed).encode()) and {*listed} <= {*row.spans.split(",")}


def test_documents_without_repeats(spark, folder, documents):
    seen, found = set(), {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, folder).collect()}
    for doc, text, _ in documents:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            window = hash(data[at : at + 100])
            if window in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, gone in zip(data, covered, strict=True) if not gone)
        assert found[doc] == (len(data), sum(covered), len(re.findall(b"\1+", covered)), sha256(kept))


def test_document_languages(spark, folder, documents):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    languages, right = {lang for _, _, lang in documents}, []
    for doc, text, lang in documents:
        row = found[doc]
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2) and 0 <= row.score <= 1
        has_letter = any(c.isalpha() for c in text or "")
        assert (row.lang_pred == "und") == (not has_letter) and row.lang_pred in languages | {"und"}
        right += [row.lang_pred == lang] * (row.held_out and has_letter and lang is not None)
    assert sum(right) > 0.95 * len(right) > 100


def test_document_licenses(spark, folder, documents):
    found = {r.doc_id: r for r in queries.document_licenses(spark, folder).collect()}
    for doc, text, _ in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        starts = {(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase}
        places, labels, row = [i for i, _ in starts], {label for _, label in starts}, found[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(starts), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= {*row.labels.split(",")} and 0 <= row.score <= 1


def test_near_duplicate_documents(spark, folder, documents):
    sets, holding = {}, defaultdict(list)
    for doc, text, _ in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc, own in sets.items():
        for other in {o for gram in own for o in holding[gram]}:
            if 100 * len(own & sets[other]) >= 75 * len(own | sets[other]):
                a, b = sorted((top(doc), top(other)))
                root[b] = a
        for gram in own:
            holding[gram].append(doc)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {doc: (len(own), top(doc)) for doc, own in sets.items()}


def test_exact_copy_groups(spark, folder, documents):
    groups = defaultdict(list)
    for doc, text, _ in documents:
        groups[lower(text)].append(doc)
    expected = {doc: (max(ids), len(ids), doc == max(ids), sha256(text.encode())) for text, ids in groups.items() for doc in ids}
    assert {r.doc_id: tuple(r)[1:] for r in queries.exact_copy_groups(spark, folder).collect()} == expected


def test_document_pieces(spark, folder, documents):
    found = queries.document_pieces(spark, folder).select("doc_id", "n_pieces", "unchanged").collect()
    assert len(found) == len(documents) and all(r.unchanged for r in found)
    assert {r.doc_id for r in found if not r.n_pieces} == {doc for doc, text, _ in documents if not text}
