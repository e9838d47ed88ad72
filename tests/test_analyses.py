"""Search, similarity, casts, genres and topics against plain readings of their rules, on whole tables."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from lexiframe.operators import associations, casts, genres, word_index
from lexiframe.plans import analyses
from lexiframe.sources import movies


def lines(base, table):
    return [line for (line,) in duckdb.sql(f"SELECT line FROM '{base}/{table}.parquet'").fetchall()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def plots(base):
    """``(doc_id, words)`` of every well-formed plot line."""
    found = []
    for line in lines(base, "plot_lines"):
        head, *words = re.findall(r"[^ \t\f,.\-]+", line) or [""]
        if re.fullmatch(r"\+?[0-9]+", head) and int(head) < 2**63:
            found.append((int(head), [w.lower() for w in words]))
    return found


@pytest.fixture(scope="module")
def roles(base):
    """Fields of every character line that names an actor."""
    return [f for f in (line.split("\t") for line in lines(base, "character_lines")) if len(f) >= 9 and f[8]]


@pytest.fixture(scope="module")
def weights(plots):
    words = defaultdict(Counter)
    for doc, tokens in plots:
        words[doc].update(tokens)
    n_docs = Counter(w for counts in words.values() for w in counts)
    return {doc: {w: n * math.log(len(words) / n_docs[w]) for w, n in counts.items()} for doc, counts in words.items()}


def test_search_scores_every_document_with_a_word(spark, base, weights):
    asked = {p: {w.lower() for w in re.findall(r"[^ ,.\-]+", p)} for p in (*analyses.SEARCH_PHRASES, "the")}
    found = analyses.search_documents(spark, base, list(asked)).collect()
    expected = {(p, doc): sum(x[w] for w in words if w in x) for p, words in asked.items() for doc, x in weights.items() if words & x.keys()}
    assert {(r.query, r.doc_id): pytest.approx(r.score, abs=1e-9) for r in found} == expected
    assert [(r.query, -r.score, r.doc_id) for r in found] == sorted((r.query, -r.score, r.doc_id) for r in found)


def test_phrases_are_found_word_for_word(spark, base, plots):
    expected = Counter()
    for phrase in analyses.EXACT_PHRASES:
        words = [w.lower() for w in re.findall(r"[^ ,.\-]+", phrase)]
        for doc, tokens in plots:
            expected[phrase, doc] += sum(tokens[i : i + len(words)] == words for i in range(len(tokens)))
    found = analyses.phrase_matches(spark, base).collect()
    assert {(r.phrase, r.doc_id): r.n_places for r in found} == +expected


def test_new_phrases_are_answered_from_the_saved_index(spark, workdir):
    docs = spark.createDataFrame([(1, "the the the END"), (1, "End the"), (2, None), (3, "of the")], "doc_id bigint, text string")
    path = f"{workdir}/index"
    word_index.save_index(docs, path, shards=3)
    find = lambda *phrases: {(r.phrase, r.doc_id, r.n_places) for r in word_index.find_phrases(spark, path, phrases).collect()}
    assert find("the the", "THE. end", "absent words", "") == {("the the", 1, 2), ("THE. end", 1, 1)}
    scores = {(r.query, r.doc_id): r.score for r in word_index.search_index(spark, path, ["of", "the", "the"]).collect()}
    assert scores == {("of", 3): pytest.approx(math.log(3)), ("the", 1): pytest.approx(4 * math.log(1.5)), ("the", 3): pytest.approx(math.log(1.5))}
    plan = word_index.search_index(spark, path, ["of"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan or "PartitionFilters: [(shard" in plan or "PartitionFilters: [shard" in plan
    with pytest.raises(ValueError):
        word_index.save_index(spark.read.parquet(f"{path}/words").select("doc_id", F.col("word").alias("text")), path)


def nearest(weights, k):
    lengths = {d: math.sqrt(sum(v * v for v in x.values())) for d, x in weights.items()}
    holding = defaultdict(list)
    for doc, x in weights.items():
        for word, v in x.items():
            if v:
                holding[word].append((doc, v / lengths[doc]))
    for doc, x in weights.items():
        scores = Counter()
        for word, v in x.items():
            for other, there in holding[word]:
                scores[other] += v / lengths[doc] * there if v else 0
        del scores[doc]
        yield doc, sorted((s for s in scores.values() if s > 0), reverse=True)[:k], scores


def test_similar_documents_are_the_nearest_of_all(spark, base, weights):
    found = defaultdict(dict)
    for row in analyses.similar_documents(spark, base).collect():
        found[row.doc_id][row.similar_id] = row.similarity
    for doc, best, scores in nearest(weights, 10):
        assert sorted(found[doc].values(), reverse=True) == pytest.approx(best)
        assert all(s == pytest.approx(scores[other]) for other, s in found[doc].items())


def test_word_associations(spark, base, plots):
    pairs = Counter(pair for _, words in plots for pair in zip(words, words[1:]))
    total, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    expected = {}
    for (first, second), n in pairs.items():
        a, b = firsts[first], seconds[second]
        cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
        score = 2 * sum(o * math.log(o * total / (row * column)) for o, row, column in cells if o)
        if n * total > a * b and score >= 10.83:
            expected[first, second] = n, pytest.approx(score, abs=1e-6)
    assert {(r.word, r.next_word): (r.n, r.score) for r in analyses.word_associations(spark, base).collect()} == expected


def test_actor_distance_and_importance(spark, base, roles):
    movies_of, cast_of = defaultdict(set), defaultdict(set)
    for f in roles:
        movies_of[f[8]].add(f[0])
        cast_of[f[0]].add(f[8])
    start = min(movies_of, key=lambda a: (-len(movies_of[a]), a.encode()))
    expected, last = {start: 0}, {start}
    while last:
        last = {b for a in last for m in movies_of[a] for b in cast_of[m]} - expected.keys()
        expected |= dict.fromkeys(last, max(expected.values()) + 1)
    assert dict(map(tuple, analyses.actor_distance(spark, base).collect())) == {a: expected.get(a) for a in movies_of}

    value = dict.fromkeys(movies_of, 1.0)
    for _ in range(150):
        mean = {m: sum(value[b] / len(movies_of[b]) for b in cast) / len(cast) for m, cast in cast_of.items()}
        value = {a: 0.15 + 0.85 * sum(mean[m] for m in found) for a, found in movies_of.items()}
    assert dict(map(tuple, analyses.actor_importance(spark, base).collect())) == pytest.approx(value, rel=1e-3)


def test_long_chains_of_casts(spark):
    """A chain of 25 invented movies, each sharing one actor with the next, and someone apart."""
    rows = [(str(i), f"a{i:02}") for i in range(25)] + [(str(i), f"a{i + 1:02}") for i in range(25)] + [("x", "alone"), ("y", "a00"), ("z", "a00")]
    cast = spark.createDataFrame(rows, "movie string, actor string")
    assert dict(map(tuple, casts.distances(cast).collect())) == {f"a{i:02}": i for i in range(26)} | {"alone": None}
    assert dict(map(tuple, casts.importance(cast).collect()))["alone"] == pytest.approx(1)
    assert casts.distances(cast.limit(0)).count() == casts.importance(cast.limit(0)).count() == 0


def test_actor_careers(spark, base, roles):
    years, movies_of = {}, defaultdict(set)
    for f in roles:
        if year := re.match("[0-9]{4}", f[2]):
            years[f[0]] = min(int(year[0]), years.get(f[0], 9999))
        movies_of[f[8]].add(f[0])
    expected = {}
    for actor, found in movies_of.items():
        if dated := sorted(years[m] for m in found if m in years):
            gaps, five = [b - a for a, b in zip(dated, dated[1:])], max(sum(y <= x < y + 5 for x in dated) for y in dated)
            expected[actor] = len(dated), dated[0], dated[-1], max(gaps, default=0), five
    assert {r.actor: tuple(r)[1:] for r in analyses.actor_careers(spark, base).collect()} == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    names = ["", "a", "b", "ab", "é", "日本", " a", *("".join(rng.choices("abé ", k=rng.randint(2, 7))) for _ in range(40))]
    for size in (37, 38, 39, 40, 41, 42, 90):
        name = "".join(rng.choices("abcdé", k=size))
        for _ in range(12):
            edited = list(name)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(edited))
                edited[at : at + 1] = rng.choice([[], ["x"], [edited[at], "y"]])
            names.append("".join(edited))
    found = associations.name_variants(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    names = sorted({*names} - {""})
    expected = {(a, b): d for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2}
    assert {(r.name, r.variant): r.edits for r in found} == expected and len(found) == len(expected) > 200


def test_genre_rollup(spark, base):
    def values(field):
        try:
            read = json.loads(field)
        except ValueError:
            return {None}
        return (isinstance(read, dict) and {*read.values()}) or {None}

    groups = defaultdict(set)
    for f in (line.split("\t") for line in lines(base, "movie_lines")):
        if len(f) >= 9 and re.fullmatch("[0-9]+", f[0].strip(" ")):
            year = re.match("[0-9]{4}", f[3])
            for genre in values(f[8]):
                for country in values(f[7]):
                    place = genre, country, int(year[0]) // 10 * 10 if year else None
                    for level in range(4):
                        groups[level, *place[:level], *[None] * (3 - level)].add(int(f[0]))
    found = analyses.genre_rollup(spark, base).collect()
    assert {tuple(r)[:4]: r.n_movies for r in found} == {k: len(v) for k, v in groups.items()} and len(found) == len(groups)


def test_genres_are_predicted_for_documents_not_learned_from(spark, base, caplog):
    found = analyses.genre_prediction(spark, base)
    documents = analyses.documents_with_genres(spark, base)
    held_out, learned = documents.where("doc_id % 5 = 0"), documents.where("doc_id % 5 <> 0")
    n, known = learned.select("doc_id").distinct().count(), learned.select("doc_id", F.explode("genres").alias("genre")).distinct()
    shares = known.groupBy("genre").agg((F.count("*") / n).alias("probability"))
    assert found.count() == held_out.select("doc_id").distinct().count() * shares.count()
    usual = held_out.select("doc_id").distinct().crossJoin(shares)
    assert genres.log_loss(found, held_out) <= 1.05 * genres.log_loss(usual, held_out)
    assert "log loss" in caplog.text and found.where("probability between 0 and 1").count() == found.count()


def test_genres_are_learned_from_words(spark, workdir):
    """Invented summaries in which one word decides the genre."""
    rng = random.Random(2)
    rows = [(i, f"{'ghost' if i % 3 else 'wedding'} {rng.choice('abcdef')} {rng.choice('ghijk')}", ["Horror"] if i % 3 else ["Comedy", "Romance"]) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, genres array<string>")
    assert genres.save_genre_model(documents.where("doc_id < 200"), f"{workdir}/model") > 0
    new = spark.createDataFrame([(1, "a ghost"), (2, "Wedding g"), (3, None)], "doc_id bigint, text string")
    found = {(r.doc_id, r.genre): r.probability for r in genres.predict_genres(spark, f"{workdir}/model", new).collect()}
    assert found[1, "Horror"] > 0.9 > 0.1 > found[2, "Horror"] and found[2, "Comedy"] > 0.9 and 0.6 < found[3, "Horror"] < 0.7


def test_topics(spark, base, plots):
    found = analyses.plot_topics(spark, base)
    sums = found.groupBy("doc_id").agg(F.sum("share").alias("all"), F.count("*").alias("n")).collect()
    assert {r.doc_id for r in sums} <= {doc for doc, _ in plots} and all(r.n == 10 and r["all"] == pytest.approx(1) for r in sums)


def movie_id(field):
    head = (re.findall(r"[^ \t\f,.\-]+", field) or [""])[0]
    return int(head) if re.fullmatch(r"\+?[0-9]+", head) and int(head) < 2**63 else None


def test_movie_catalog(spark, base):
    latest = {}
    for name, offset, line, loaded in duckdb.sql(f"SELECT file_name, byte_offset, line, loaded_at FROM '{base}/movie_lines.parquet'").fetchall():
        f = line.split("\t")
        if len(f) >= 9 and re.fullmatch("[0-9]+", f[0].strip(" ")):
            latest[int(f[0])] = max(latest.get(int(f[0]), ()), (loaded, name, offset, f))

    def read(*fields):
        title, day, amount, minutes, *objects = fields
        full = dt.date.fromisoformat(day) if len(day) == 10 else None
        number = lambda x, kind: kind(x) if x else None
        return title, int(day[:4]) if day else None, full, number(amount, int), number(minutes, float), *(sorted({*json.loads(x).values()}) for x in objects)

    found = {r.movie_id: tuple(r)[1:] for r in analyses.movie_catalog(spark, base).collect()}
    assert found == {i: read(*f[2:9]) for i, (*_, f) in latest.items()}


def test_movie_profiles(spark, base, plots):
    words, titles, actors = Counter(), defaultdict(set), defaultdict(set)
    for doc, tokens in plots:
        words[doc] += len(tokens)
    for table, least, field, found in (("movie_lines", 3, 2, titles), ("character_lines", 9, 8, actors)):
        for f in (line.split("\t") for line in lines(base, table)):
            if len(f) >= least and movie_id(f[0]) is not None:
                found[movie_id(f[0])].add(f[field])
    expected = {i: (sorted(titles.get(i, ())), len(actors.get(i, set()) - {""}), words[i]) for i in {*words, *titles, *actors}}
    assert {r.movie_id: tuple(r)[1:] for r in analyses.movie_profiles(spark, base).collect()} == expected


def test_character_mentions(spark, base, plots):
    texts, expected = defaultdict(list), {}
    for doc, tokens in plots:
        texts[doc].append(tokens)
    for f in (line.split("\t") for line in lines(base, "character_lines")):
        if len(f) >= 4 and (movie := movie_id(f[0])) in texts and (movie, f[3]) not in expected:
            if name := [w.lower() for w in re.findall(r"[^ \t\f,.\-]+", f[3])]:
                expected[movie, f[3]] = sum(t[i : i + len(name)] == name for t in texts[movie] for i in range(len(t)))
    assert {(r.movie_id, r.character): r.n_mentions for r in analyses.character_mentions(spark, base).collect()} == expected and any(expected.values())


def test_movie_fields(spark, make_lines):
    """Invented metadata lines."""
    fields = ["x", "t", "1999-01-02", "", "", "{}", '{"/m/1": "B", "/m/2": "A", "/m/3": "A"}']
    rows = ["\t".join([i, *fields, genres]) for i, genres in ((" 007", "{}"), ("1", "[1]"), ("-2", '{"a": "D\\u00e9"}'), ("x", "{}"), ("9" * 20, "{}"))]
    found = movies.read_movies(make_lines([*rows, "5\tshort"]), signed=True).collect()
    assert [tuple(r) for r in found] == [(7, 1999, ["A", "B"], []), (1, 1999, ["A", "B"], None), (-2, 1999, ["A", "B"], ["Dé"])]
    assert movies.read_movies(make_lines(rows)).count() == 2
