"""Movie and character metadata lines read as typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import text as tx

_MOVIE_FIELDS = 9
_ACTOR_FIELD = 8


def _number(field: Column, pattern: str) -> Column:
    """A field without the spaces around it as a 64-bit number, or null when it isn't one."""
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("long"))


def year_of(field: Column) -> Column:
    """The year a date begins with: its first four characters, if they are digits."""
    return F.regexp_extract(field, "^[0-9]{4}", 0).try_cast("int")


def names_in(field: Column) -> Column:
    """The distinct values of a JSON object such as ``{"/m/01": "Drama"}``; null if it can't be read."""
    values = F.map_values(F.from_json(field, "map<string,string>"))
    return F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))


def read_movies(lines: DataFrame, signed: bool = False) -> DataFrame:
    """``(movie_id, year, countries, genres)`` of every movie line with nine fields and an id.

    Leading zeros and spaces around the id don't count; with ``signed`` it may have a sign.
    Lines are not merged by id.
    """
    fields = tx.tsv_fields("line")
    movies = lines.where(tx.field_count("line") >= _MOVIE_FIELDS).select(
        _number(F.get(fields, 0), "^[+-]?[0-9]+$" if signed else "^[0-9]+$").alias("movie_id"),
        year_of(F.get(fields, 3)).alias("year"),
        names_in(F.get(fields, 7)).alias("countries"),
        names_in(F.get(fields, 8)).alias("genres"),
    )
    return movies.where("movie_id is not null")


def read_cast(lines: DataFrame) -> DataFrame:
    """``(movie, actor, year)`` of every character line that names an actor, ids and names as written."""
    fields = tx.tsv_fields("line")
    named = lines.where(tx.field_count("line") > _ACTOR_FIELD)
    return named.select(F.get(fields, 0).alias("movie"), F.get(fields, _ACTOR_FIELD).alias("actor"), year_of(F.get(fields, 2)).alias("year")).where("actor <> ''")


def add_genres(docs: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``(doc_id, text, genres)`` of the documents whose movie's genres can be read.

    A movie with several lines has the genres of all of them.
    """
    known = read_movies(movie_lines, signed=True).where("genres is not null")
    merged = known.groupBy("movie_id").agg(F.array_distinct(F.flatten(F.collect_list("genres"))).alias("genres"))
    return docs.join(merged, docs["doc_id"] == merged["movie_id"]).select("doc_id", "text", "genres")


def read_catalog(lines: DataFrame) -> DataFrame:
    """One typed record per movie, from its line that landed last.

    Lines with fewer than nine fields or without a whole-number id are left out, see
    :func:`malformed_movie_lines`. Of lines that landed together the last by file name and
    offset counts. Fields that can't be read are null.
    """
    fields = tx.tsv_fields("line")
    date, amount, minutes = (F.get(fields, i) for i in (3, 4, 5))
    day = F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date.try_cast("date"))
    record = F.struct(
        F.get(fields, 2).alias("title"),
        F.when(date.rlike("^[0-9]{4}$"), date.try_cast("int")).otherwise(F.year(day)).alias("release_year"),
        day.alias("release_date"),
        F.when(amount.rlike("^[0-9]+$"), amount.try_cast("long")).alias("box_office"),
        F.when(minutes.rlike("^[0-9]+([.][0-9]+)?$"), minutes.try_cast("double")).alias("runtime"),
        *[names_in(F.get(fields, i)).alias(name) for i, name in enumerate(("languages", "countries", "genres"), 6)],
    )
    landed = F.struct("loaded_at", "file_name", "byte_offset")
    known = lines.where(_is_movie()).select(_number(F.get(fields, 0), "^[0-9]+$").alias("movie_id"), landed.alias("landed"), "line")
    # Lines are typed after the choice, so only one per movie is parsed.
    return known.groupBy("movie_id").agg(F.max_by("line", "landed").alias("line")).select("movie_id", record.alias("record")).select("movie_id", "record.*")


def _is_movie() -> Column:
    return (tx.field_count("line") >= _MOVIE_FIELDS) & _number(F.get(tx.tsv_fields("line"), 0), "^[0-9]+$").isNotNull()


def malformed_movie_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, line)`` of the movie lines that have no record in the catalog."""
    return lines.where(~_is_movie()).select("file_name", "byte_offset", "line")
