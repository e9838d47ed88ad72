"""Column expressions for the two line layouts and the two tokenizers.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so the work stays inside whole-stage code generation.

A plot summary line is ``ID DELIMITER TEXT``. Its first run of non-delimiter
characters must be a signed 64-bit decimal id. Two reading modes exist:

* raw: the line is used as it is; tokens keep case and punctuation.
* normalized: every ``,`` ``.`` and ``-`` is first replaced by a space, so
  ``12.5 x`` reads as id 12 with text ``5 x``; tokens are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW = "raw"
NORMALIZED = "normalized"
MODES = (RAW, NORMALIZED)

# Characters that end a token: space, tab, line feed, carriage return, form feed.
TOKEN_DELIMITERS = " \t\n\r\f"
# Characters that the normalized mode turns into spaces before anything else.
NORMALIZED_BREAKS = ",.-"

RAW_TOKEN = "[^ \\t\\n\\r\\f]+"
NORM_TOKEN = "[^ \\t\\n\\r\\f,.\\-]+"
ID_PATTERN = "^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def blank_breaks(text: Column | str) -> Column:
    """Replace every ``,`` ``.`` and ``-`` by a space."""
    return F.regexp_replace(_col(text), "[,.\\-]", " ")


def _delimiters(mode: str) -> str:
    """Characters that end the id in ``mode``: the breaks count as spaces when normalized."""
    return TOKEN_DELIMITERS + (NORMALIZED_BREAKS if check_mode(mode) == NORMALIZED else "")


def _class(chars: str) -> str:
    return "[" + chars.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r").replace(
        "\f", "\\f"
    ).replace("-", "\\-") + "]"


def id_head(line: Column | str, mode: str) -> Column:
    """The first run of non-delimiter characters of a line, as ``mode`` reads it.

    An anchored match that stops at the end of the id, so it is cheap even
    on very long lines.
    """
    cls = _class(_delimiters(mode))
    return F.regexp_extract(_col(line), f"^{cls}*([^{cls[1:-1]}]*)", 1)


def text_after_head(line: Column | str, mode: str, blank: bool = True) -> Column:
    """The line after its first run, minus the one delimiter that ends the run.

    In normalized mode with ``blank`` the breaks in the text are replaced
    by spaces, as the mode's reading of the line has them; tokenizers that
    already break at ``,.-`` can skip that copy with ``blank=False``.
    """
    chars = _delimiters(mode)
    parts = F.split(F.ltrim(_col(line), F.lit(chars)), _class(chars), 2)
    text = F.coalesce(F.get(parts, 1), F.lit(""))
    return blank_breaks(text) if blank and mode == NORMALIZED else text


def parse_id(head: Column) -> Column:
    """Signed 64-bit decimal id, or null when ``head`` is not one.

    Only ``[+-]?[0-9]+`` is accepted; leading zeros and ``+`` are dropped,
    and values outside the 64-bit range give null.
    """
    return F.when(head.rlike(ID_PATTERN), head.try_cast("long"))


def raw_tokens(text: Column | str) -> Column:
    """Array of the whitespace-delimited tokens of ``text``, verbatim."""
    return F.regexp_extract_all(_col(text), F.lit(RAW_TOKEN), 0)


def normalized_tokens(text: Column | str) -> Column:
    """Array of tokens that also break at ``,`` ``.`` and ``-``, not yet lower-cased.

    Extracting runs of characters other than the delimiters and the breaks
    gives the same tokens as blanking the breaks first, without copying
    the text. Lower-case each token alone with :func:`lower_token`.
    """
    return F.regexp_extract_all(_col(text), F.lit(NORM_TOKEN), 0)


def lower_token(word: Column | str) -> Column:
    """Locale-free full Unicode lower-case mapping of one token.

    Applied to each token alone, so the case context of a character never
    reaches past its token: a capital sigma ending a token becomes ``ς``. The
    collation makes the mapping independent of the locale of the JVM.
    """
    return F.collate(F.lower(F.collate(_col(word), "UNICODE")), "UTF8_BINARY")


def count_raw_tokens(text: Column | str) -> Column:
    """Number of raw tokens in ``text`` without building the array."""
    return F.regexp_count(_col(text), F.lit(RAW_TOKEN))


def count_normalized_tokens(text: Column | str) -> Column:
    """Number of normalized tokens in ``text`` without building the array."""
    return F.regexp_count(_col(text), F.lit(NORM_TOKEN))


def field_count(line: Column | str) -> Column:
    """Number of tab-separated fields: one more than the number of tabs."""
    line = _col(line)
    return (F.length(line) - F.length(F.replace(line, F.lit("\t"), F.lit(""))) + 1).cast("int")


def tsv_fields(line: Column | str) -> Column:
    """All tab-separated fields of a line, empty ones kept."""
    return F.split(_col(line), "\t", -1)


def postings_text(postings: Column | str) -> Column:
    """Render ``array<struct<doc_id, tf>>`` as ``id,tf id,tf ...``."""
    return F.array_join(
        F.transform(_col(postings), lambda p: F.concat_ws(",", p["doc_id"], p["tf"])), " "
    )

