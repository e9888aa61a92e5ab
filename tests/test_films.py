import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castellan.plans import films as f
from castellan.sources.documents import read_shards, write_shards
from castellan.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (f.films_null_profile_job, f.FILMS_NULL_PROFILE_SQL),
        (f.country_values_job, f.COUNTRY_VALUES_SQL),
        (f.top_years_by_rating_job, f.TOP_YEARS_BY_RATING_SQL),
        (f.top_countries_in_year_job, f.TOP_COUNTRIES_IN_YEAR_SQL),
        (f.most_prolific_directors_job, f.MOST_PROLIFIC_DIRECTORS_SQL),
        (f.best_rated_directors_job, f.BEST_RATED_DIRECTORS_SQL),
        (f.top_genres_by_rating_job, f.TOP_GENRES_BY_RATING_SQL),
        (f.country_year_matrix_job, f.COUNTRY_YEAR_MATRIX_SQL),
        (f.format_by_decade_job, f.FORMAT_BY_DECADE_SQL),
        (f.top_actors_job, f.TOP_ACTORS_SQL),
        (f.film_people_job, f.FILM_PEOPLE_SQL),
    ],
)
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_prepare_films_round_trips_through_text(spark, data_dir, tmp_path):
    out = f.prepare_films_job(spark, data_dir, str(tmp_path))
    assert_matches_sql(out, f.PREPARE_FILMS_SQL, data_dir)


def test_empty_text_stays_empty_and_ratings_keep_their_digits(spark, tmp_path):
    # Made-up record whose country and genre hold nothing but what cleaning removes.
    raw = [("1", "F", "2011", "95 m", "... ", "D", "...)\n", "\nA, ...", "7.12345", "kinoteka_y2011")]
    (tmp_path / "in").mkdir()
    spark.createDataFrame(raw, SCHEMAS["films_raw"]).write.parquet(str(tmp_path / "in" / "films_raw.parquet"))
    row = f.prepare_films_job(spark, str(tmp_path / "in"), str(tmp_path / "out")).first()
    assert (row.country, row.genre) == ("", "")
    assert f.top_years_by_rating_job(spark, str(tmp_path / "in")).first().mean_rating == 7.12345


def test_film_report_repeats_the_single_reports(spark, data_dir, tmp_path):
    report = f.film_analysis_report_job(spark, data_dir, str(tmp_path)).orderBy("report", "place").collect()
    for job, subject in (
        (f.top_years_by_rating_job, "film_year"),
        (f.top_countries_in_year_job, "country"),
        (f.most_prolific_directors_job, "director"),
        (f.best_rated_directors_job, "director"),
        (f.top_genres_by_rating_job, "genre"),
        (f.top_actors_job, "main_roles"),
    ):
        mine = [r for r in report if f"{r.report}_job" == job.__name__]
        single = job(spark, data_dir).collect()
        assert [r.place for r in mine] == list(range(1, len(single) + 1))
        assert {r.subject for r in mine} == {str(r[subject]) for r in single}
    assert spark.read.parquet(str(tmp_path / "format_by_decade")).count() > 0


def test_cleaning_rules(spark):
    # Made-up scraped records covering each cleaning rule.
    raw = [
        ("1", "Ф1", "2011", "95 мин.", "Peru... ", "D", "film noir, drama...)\n", "\nA B, C D, ...", "7.3", "kinoteka_y2011"),
        ("2", "Ф2", "2011", "12.5 мин.", "Peru, Chile", "D", "drama)\n", "\nA B, ...", "7", "kinoteka_y2011"),
        ("3", "Ф3", "2011", " 95 мин.", "Peru, ", "D", "drama)\n", "\nA, ...", "6", "kinoteka_y2011"),
        ("4", "Ф4", "2011", "unknown", "Peru, ", "D", "drama)\n", "\nA, ...", "6", "kinoteka_y2011"),
        ("5", "Ф5", "2011", "60 мин.", " ", "D", "drama)\n", "\n", "6", "kinoteka_y2011"),
        ("6", "Ф6", "2011", "61 мин.", " ", "D", "drama)\n", "\nZ, ...", "6", "kinoteka_y2011"),
        ("7", "system.version", "2011", "61 мин.", " ", "D", "x)\n", "\nZ, ...", "6", "admin"),
        ("8", "Ф8", None, "61 мин.", " ", "D", "x)\n", "\nZ, ...", "6", "kinoteka_y2011"),
    ]
    df = spark.createDataFrame(raw, SCHEMAS["films_raw"])
    got = {r.film_name: r for r in f.prepare_films(df, patches={"Ф6": "Chile"}).collect()}
    assert set(got) == {"Ф1", "Ф2", "Ф6"}
    assert (got["Ф1"].film_time_min, got["Ф1"].country, got["Ф1"].genre, got["Ф1"].main_roles) == (
        95, "Peru", "filmnoir,drama", "A B, C D"
    )
    assert (got["Ф2"].film_time_min, got["Ф2"].country, got["Ф2"].rating) == (12, "PeruChile", 7.0)
    assert got["Ф6"].country == "Chile"
    fmt = {(r.decade, r.full): r.film_count for r in f.format_by_decade(f.prepare_films(df)).collect()}
    assert fmt == {(2010, "y"): 2, (2010, "n"): 1}


def test_period_labels(spark):
    # Made-up clean films at the label and length boundaries.
    films = spark.createDataFrame(
        [("a", 1995, 60, "c", "d", "g", "r", 5.0), ("b", 2010, 61, "c", "d", "g", "r", 5.0), ("c", 2011, 61, "c", "d", "g", "r", 5.0)],
        f.FILMS_SCHEMA,
    )
    got = {(r.decade, r.full): r.film_count for r in f.format_by_decade(films).collect()}
    assert got == {(2000, "n"): 1, (2000, "y"): 1, (2010, "y"): 1}


def test_sharded_export_round_trip(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/films_raw.parquet")
    root = str(tmp_path / "export")
    write_shards(raw, root)
    schema = SCHEMAS["films_raw"].rsplit(", shard STRING", 1)[0]
    back = read_shards(spark, root, schema, skip=["admin", "local"])
    expected = raw.filter(~F.col("shard").isin("admin", "local"))
    assert back.exceptAll(expected.select(*back.columns)).count() == 0
    assert expected.select(*back.columns).exceptAll(back).count() == 0


def test_equal_means_tie_by_name(spark):
    """Made-up films: groups of 3, 4 and 6 that all average 8.3, and one just below."""
    ratings = {"d": [8.3] * 3, "c": [8.1, 8.5, 8.2, 8.4], "b": [8.3, 8.0, 8.6, 7.9, 8.7, 8.3], "a": [8.2, 8.3, 8.3]}
    rows = [(f"{name}{k}", 2000 + ord(name), 90, "c", name, name, "r", r) for name, group in ratings.items() for k, r in enumerate(group)]
    films = spark.createDataFrame(rows, f.FILMS_SCHEMA)
    assert [r.director for r in f.best_rated_directors(films).collect()] == ["b", "c", "d", "a"]
    assert [r.genre for r in f.top_genres_by_rating(films).collect()] == ["b", "c", "d", "a"]
    assert [r.film_year - 2000 for r in f.top_years_by_rating(films).collect()] == [ord(c) for c in "bcda"]
    assert {r.mean_rating for r in f.best_rated_directors(films, k=3).collect()} == {8.3}


def test_shard_without_a_name_survives_the_export(spark, tmp_path):
    rows = spark.createDataFrame([("1", ""), ("2", "y2011"), ("3", "admin")], "_id STRING, shard STRING")
    back = read_shards(spark, write_shards(rows, str(tmp_path / "export")), "_id STRING", skip=["admin"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", ""), ("2", "y2011")]


def test_partners_in_films_with_long_lists_of_people(spark):
    """Made-up films of up to 40 people, with a repeated film, repeated and empty names: pairs are counted in small tasks."""
    casts = [[f"p{k * (i + 1) % 67}" for i in range(k % 41)] for k in range(60)] + [["p1", "p1", ""], ["alone"], ["late", "p9"]]
    rows = [(f"f{k}", 2000 + k, 90, "c", cast[0] if cast else "", "g", ", ".join(cast), 5.0) for k, cast in enumerate(casts)]
    films = spark.createDataFrame(rows + rows[:20], f.FILMS_SCHEMA)
    people = [set(cast) - {""} for cast in casts]
    shared = Counter((a, b) for cast in people for a in cast for b in cast if a != b)
    expected = {a: (None, 0) for cast in people for a in cast}
    for a, b in sorted(shared, key=lambda pair: (-shared[pair], pair[1]), reverse=True):
        expected[a] = (b, shared[a, b])
    found = f.film_people(films, task_pairs=1000)
    assert {r.name: (r.partner, r.shared_films) for r in found.collect()} == expected
    tasks = sum(len(cast) * (len(cast) - 1) // 2 for cast in people) // 1000 + 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert tasks > 5 and re.search(rf"hashpartitioning\(name#\d+, partner#\d+, {tasks}\)", plan)
    assert f.film_people(films.limit(0)).count() == 0


def test_duplicate_records_match_sql(spark, data_dir):
    assert_matches_sql(f.film_duplicate_records_job(spark, data_dir), f.FILM_DUPLICATE_RECORDS_SQL, data_dir)
