"""Random lines against a brute-force Python reading of the same rules.

The lines are made up by the test: random heads (signs, zeros, junk, huge
numbers), random delimiters and letters with case subtleties.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexiframe.functions import text as tx
from lexiframe.operators import counting, tokenize
from lexiframe.sources import documents

DELIMS = " \t\f"
TOKEN_RAW = re.compile(r"[^ \t\n\r\f]+")
TOKEN_NORM = re.compile(r"[^ \t\n\r\f,.\-]+")
HEAD = re.compile(r"[+-]?[0-9]+")

heads = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.sampled_from(["+7", "007", "-0", "12.5", "12,3", "-5", "99999999999999999999", "#1", "N/A", "\ufeff3", ""]),
)
# Letters with case subtleties (capital and small sigma, dotted capital I,
# composed and decomposed accents), punctuation that stays in tokens, the
# breaks of the normalized mode, and spaces that do or do not split.
text_chars = st.sampled_from(
    [
        "a", "A", "b", "\u03a3", "\u03c3", "\u0391", "\u0392", "\u0130", "\u00e9", "e\u0301",
        "'", "!", ";", ",", ".", "-", " ", "\t", "\f", "\u000b", "\u00a0", "\u200b", "\u2014", "1",
        "\u0391\u03a3", "\u03a3\u0391",
    ]
)
lines = st.builds(
    lambda lead, head, sep, body: lead + head + sep + "".join(body),
    st.sampled_from(["", " ", "  ", "\t"]),
    heads,
    st.sampled_from(["\t", " ", "\t\t", ",", "", "\u00a0"]),
    st.lists(text_chars, max_size=25),
)


def brute_parse(line, mode):
    prepared = re.sub(r"[,.\-]", " ", line) if mode == tx.NORMALIZED else line
    stripped = prepared.lstrip(DELIMS)
    m = re.match(r"[^ \t\n\r\f]*", stripped)
    head = m.group(0)
    if not HEAD.fullmatch(head):
        return None
    value = int(head)
    if not -(2**63) <= value < 2**63:
        return None
    rest = stripped[len(head):]
    return value, rest[1:] if rest else ""


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=12))
def test_parse_and_tokenize_match_brute_force(make_lines, sample):
    frame = make_lines(sample)
    for mode in tx.MODES:
        expected = [p for p in (brute_parse(line, mode) for line in sample) if p is not None]
        docs = documents.read_documents(frame, mode, "drop")
        assert sorted(tuple(r) for r in docs.collect()) == sorted(expected)
    raw_docs = [p for p in (brute_parse(line, tx.RAW) for line in sample) if p is not None]
    norm_docs = [p for p in (brute_parse(line, tx.NORMALIZED) for line in sample) if p is not None]
    raw = sorted((i, w) for i, t in raw_docs for w in TOKEN_RAW.findall(t))
    norm = sorted((i, w.lower()) for i, t in norm_docs for w in TOKEN_NORM.findall(t))
    spark_raw = tokenize.tokenize_raw(documents.read_documents(frame, tx.RAW, "drop"))
    spark_norm = tokenize.tokenize_normalized(documents.read_documents(frame, tx.NORMALIZED, "drop"))
    assert sorted(tuple(r) for r in spark_raw.collect()) == raw
    assert sorted(tuple(r) for r in spark_norm.collect()) == norm
    total = counting.total_word_count(documents.read_documents(frame, tx.RAW, "drop")).first()["n_words"]
    assert total == len(raw)
    bad = documents.malformed_document_lines(frame).collect()
    assert sum(1 for r in bad if r["mode"] == "raw") == len(sample) - len(raw_docs)
    assert sum(1 for r in bad if r["mode"] == "normalized") == len(sample) - len(norm_docs)
