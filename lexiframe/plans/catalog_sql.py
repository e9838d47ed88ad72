"""Reference SQL for the corpus queries, in DuckDB's dialect.

Each constant states what the query of the same name in
:mod:`lexiframe.plans.catalog` returns, over views named after the tables
(``plot_lines``, ``movie_lines``, ``character_lines``, ``stop_list``). The
test suite runs them in DuckDB and compares the rows with Spark's.

DuckDB lower-cases code point by code point. The locale-free full mapping
that the queries use differs in two places the corpus exercises, so the SQL
spells them out: ``İ`` becomes ``i`` plus a combining dot above, and a
capital sigma that ends a word (a cased letter before it, none after it,
ignoring case-ignorable marks) becomes the final form ``ς``.
"""

from __future__ import annotations

# Case-ignorable characters that may sit between a sigma and its neighbours.
_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''’.:·]*"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"


def _lower_full(expr: str) -> str:
    """DuckDB expression: full lower-case mapping of the word ``expr``."""
    sigma = rf"({_CASED}{_IGNORABLE})Σ({_IGNORABLE})([^\p{{Lu}}\p{{Ll}}\p{{Lt}}]|$)"
    return (
        f"lower(regexp_replace(replace({expr}, chr(304), 'i' || chr(775)), "
        f"'{sigma}', '\\1' || chr(962) || '\\2\\3', 'g'))"
    )


_DELIMS = r"[ \t\n\r\f]"
_TOKEN = r"[^ \t\n\r\f]+"

# Shared parse of the plot lines, in both modes, and of the metadata lines.
_BASE = rf"""
WITH
raw_parse AS (
  SELECT file_name, byte_offset, line, regexp_extract_all(line, '{_TOKEN}') AS t FROM plot_lines),
norm_parse AS (
  SELECT file_name, byte_offset, line,
         regexp_extract_all(translate(line, ',.-', '   '), '{_TOKEN}') AS t FROM plot_lines),
raw_docs AS (
  SELECT file_name, byte_offset, line, TRY_CAST(t[1] AS BIGINT) AS doc_id, t[2:] AS words
  FROM raw_parse
  WHERE regexp_full_match(coalesce(t[1], ''), '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL),
norm_docs AS (
  SELECT file_name, byte_offset, line, TRY_CAST(t[1] AS BIGINT) AS doc_id, t[2:] AS words
  FROM norm_parse
  WHERE regexp_full_match(coalesce(t[1], ''), '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL),
raw AS (SELECT doc_id, unnest(words) AS word FROM raw_docs),
tok AS (
  SELECT doc_id, {_lower_full('w')} AS word
  FROM (SELECT doc_id, unnest(words) AS w FROM norm_docs)),
stop AS (SELECT DISTINCT line AS word FROM stop_list),
kept AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop)),
freq AS (SELECT word, count(*) AS n FROM tok GROUP BY word),
tfs AS (SELECT word, doc_id, count(*) AS tf FROM tok GROUP BY word, doc_id),
movie_fields AS (SELECT file_name, byte_offset, line, string_split(line, chr(9)) AS f FROM movie_lines),
character_fields AS (SELECT file_name, byte_offset, line, string_split(line, chr(9)) AS f FROM character_lines),
titles AS (SELECT f[1] AS key, f[3] AS value FROM movie_fields WHERE len(f) >= 3),
actors AS (SELECT f[1] AS key, f[9] AS value FROM character_fields WHERE len(f) >= 9),
tagged AS (SELECT key, value, 1 AS src FROM titles UNION ALL SELECT key, value, 2 AS src FROM actors)
"""

TOKENIZE_RAW_SQL = _BASE + "SELECT doc_id, word FROM raw"
TOKENIZE_NORMALIZED_SQL = _BASE + "SELECT doc_id, word FROM tok"
REMOVE_STOPWORDS_SQL = _BASE + "SELECT doc_id, word FROM kept"
TOTAL_WORD_COUNT_SQL = _BASE + "SELECT count(*) AS n_words FROM raw"
WORD_FREQUENCY_SQL = _BASE + "SELECT word, n FROM freq ORDER BY n DESC, word"
WORD_FREQUENCY_NO_STOPWORDS_SQL = (
    _BASE + "SELECT word, count(*) AS n FROM kept GROUP BY word ORDER BY n DESC, word"
)
TOP_WORDS_SQL = _BASE + "SELECT word, n FROM freq ORDER BY n DESC, word LIMIT 100"
TERM_FREQUENCY_SQL = _BASE + "SELECT word, doc_id, tf FROM tfs"
DOCUMENT_FREQUENCY_SQL = _BASE + "SELECT word, count(*) AS n_docs FROM tfs GROUP BY word"
BUILD_POSTINGS_SQL = (
    _BASE
    + "SELECT word, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings "
    + "FROM tfs GROUP BY word"
)
INVERTED_INDEX_SQL = (
    _BASE
    + "SELECT word, string_agg(CAST(doc_id AS VARCHAR) || ',' || CAST(tf AS VARCHAR), ' ' ORDER BY doc_id) "
    + "AS postings FROM tfs GROUP BY word ORDER BY word"
)
INVERTED_INDEX_NO_STOPWORDS_SQL = (
    _BASE
    + ", ktfs AS (SELECT word, doc_id, count(*) AS tf FROM kept GROUP BY word, doc_id) "
    + "SELECT word, string_agg(CAST(doc_id AS VARCHAR) || ',' || CAST(tf AS VARCHAR), ' ' ORDER BY doc_id) "
    + "AS postings FROM ktfs GROUP BY word ORDER BY word"
)
TOKENS_PER_DOCUMENT_SQL = (
    _BASE + "SELECT doc_id, count(*) AS n_lines, sum(len(words)) AS n_tokens FROM norm_docs GROUP BY doc_id"
)
REPEATED_DOCUMENT_IDS_SQL = (
    _BASE
    + "SELECT doc_id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files "
    + "FROM norm_docs GROUP BY doc_id HAVING count(*) >= 2"
)
READ_DOCUMENTS_SQL = (
    _BASE
    + rf"SELECT doc_id, regexp_extract(line, '^{_DELIMS}*[^ \t\n\r\f]+{_DELIMS}?(.*)$', 1, 's') AS text "
    + "FROM raw_docs"
)
READ_DOCUMENTS_NORMALIZED_SQL = (
    _BASE
    + rf"SELECT doc_id, regexp_extract(translate(line, ',.-', '   '), "
    + rf"'^{_DELIMS}*[^ \t\n\r\f]+{_DELIMS}?(.*)$', 1, 's') AS text FROM norm_docs"
)
MALFORMED_DOCUMENT_LINES_SQL = (
    _BASE
    + "SELECT file_name, byte_offset, line, 'raw' AS mode FROM raw_parse "
    + "WHERE NOT (regexp_full_match(coalesce(t[1], ''), '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL) "
    + "UNION ALL SELECT file_name, byte_offset, line, 'normalized' AS mode FROM norm_parse "
    + "WHERE NOT (regexp_full_match(coalesce(t[1], ''), '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL)"
)
READ_MOVIE_TITLES_SQL = _BASE + "SELECT key, value FROM titles"
READ_CHARACTER_ACTORS_SQL = _BASE + "SELECT key, value FROM actors"
MALFORMED_TSV_LINES_SQL = (
    _BASE
    + "SELECT 'movie' AS source, file_name, byte_offset, line, CAST(len(f) AS INTEGER) AS n_fields "
    + "FROM movie_fields WHERE len(f) < 3 UNION ALL "
    + "SELECT 'character' AS source, file_name, byte_offset, line, CAST(len(f) AS INTEGER) AS n_fields "
    + "FROM character_fields WHERE len(f) < 9"
)
READ_STOPWORDS_SQL = _BASE + "SELECT word FROM stop"
STOPWORD_HITS_SQL = (
    _BASE
    + "SELECT s.word, coalesce(f.n, 0) AS n_removed FROM stop s LEFT JOIN freq f ON s.word = f.word"
)
INEFFECTIVE_STOPWORDS_SQL = (
    _BASE
    + "SELECT word, CASE WHEN word = '' THEN 'empty' "
    + r"WHEN regexp_matches(word, '[ \t\n\r\f,.\-]') THEN 'delimiter' "
    + f"WHEN {_lower_full('word')} <> word THEN 'not_lower_case' END AS reason "
    + "FROM stop WHERE word = '' "
    + r"OR regexp_matches(word, '[ \t\n\r\f,.\-]') "
    + f"OR {_lower_full('word')} <> word"
)
COGROUP_SQL = (
    _BASE
    + "SELECT key, coalesce(list_sort(list(value) FILTER (WHERE src = 1)), []) AS left, "
    + "coalesce(list_sort(list(value) FILTER (WHERE src = 2)), []) AS right FROM tagged GROUP BY key"
)
COGROUP_JOIN_SQL = (
    _BASE + "SELECT key, string_agg(value, ',' ORDER BY src, value) AS joined FROM tagged GROUP BY key ORDER BY key"
)
ORPHAN_JOIN_KEYS_SQL = (
    _BASE
    + "SELECT key, CASE WHEN count(*) FILTER (WHERE src = 1) > 0 THEN 'movie' ELSE 'character' END AS side, "
    + "count(*) AS n_values FROM tagged GROUP BY key "
    + "HAVING (count(*) FILTER (WHERE src = 1) = 0) <> (count(*) FILTER (WHERE src = 2) = 0)"
)
TITLE_WORD_FREQUENCY_SQL = (
    _BASE
    + ", title_tok AS (SELECT "
    + _lower_full("w")
    + f" AS word FROM (SELECT unnest(regexp_extract_all(translate(value, ',.-', '   '), '{_TOKEN}')) AS w "
    + "FROM titles)) SELECT word, count(*) AS n FROM title_tok GROUP BY word ORDER BY n DESC, word"
)
WRITE_RESULTS_SQL = _BASE + "SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM freq"
COUNT_TOKENS_SQL = _BASE + "SELECT count(*) AS n_words FROM raw"
COUNT_BY_WORD_SQL = _BASE + "SELECT word, n FROM freq"
SORT_BY_KEY_SQL = _BASE + "SELECT word, doc_id, tf FROM tfs ORDER BY word, doc_id"
READ_COUNTS_SQL = _BASE + "SELECT word, doc_id, tf FROM tfs"
TAGGED_UNION_SQL = _BASE + "SELECT key, value, src FROM tagged"
ORDER_WITHIN_GROUP_SQL = (
    _BASE + "SELECT key, row_number() OVER (PARTITION BY key ORDER BY src, value) - 1 AS pos, src, value FROM tagged"
)
CONCAT_BY_KEY_SQL = _BASE + "SELECT key, string_agg(value, ',' ORDER BY src, value) AS joined FROM tagged GROUP BY key"
READ_TSV_FIELDS_SQL = _BASE + "SELECT f[1] AS key, f[4] AS value FROM character_fields WHERE len(f) >= 4"
RANK_BY_COUNT_SQL = _BASE + "SELECT word, n FROM freq ORDER BY n DESC, word"
CHARACTER_NAME_FREQUENCY_SQL = (
    _BASE
    + ", name_tok AS (SELECT "
    + _lower_full("w")
    + f" AS word FROM (SELECT unnest(regexp_extract_all(translate(f[4], ',.-', '   '), '{_TOKEN}')) AS w "
    + "FROM character_fields WHERE len(f) >= 4)) SELECT word, count(*) AS n FROM name_tok GROUP BY word ORDER BY n DESC, word"
)
ACTOR_MOVIE_COUNTS_SQL = (
    _BASE
    + "SELECT f[9] AS actor, count(DISTINCT f[1]) AS n_movies FROM character_fields WHERE len(f) >= 9 "
    + "GROUP BY actor ORDER BY n_movies DESC, actor"
)
