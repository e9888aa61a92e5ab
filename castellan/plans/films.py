"""Film catalogue: cleaning of scraped film records and the catalogue reports.

``prepare_films`` follows the scrape's quirks literally: replacements are
plain substrings applied in order (so ``"A, B"`` becomes ``"AB"``), nothing is
trimmed, and films scraped twice stay twice. It is a chain of narrow
projections and filters with no shuffle, apart from the optional broadcast of a
caller's patch table.

Reports group the clean films. Means are exact: ratings are summed as decimals
and divided once, so equal means compare equal before a top-k cut. Top-k ties
break by the group key in byte order, and the cut is a
``TakeOrderedAndProject`` (per-partition top-k, then a merge), never a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.text import first_token, plain_decimal, split_list, strip_literals
from castellan.session import job_folder
from castellan.sources.documents import read_shards
from castellan.sources.sinks import cut_lineage, replace_table
from castellan.sources.tables import column_names, literal_table, read_table
from castellan.sources.text import write_delimited

SYSTEM_SHARDS = ("admin", "local")
FILM_COLUMNS = ["film_name", "film_year", "film_time_min", "country", "director", "genre", "main_roles", "rating"]
FILMS_SCHEMA = (
    "film_name STRING, film_year INT, film_time_min INT, country STRING, director STRING, genre STRING, "
    "main_roles STRING, rating DOUBLE"
)
RAW_FIELDS = ["film_name", "film_year", "film_time", "country", "director", "genre", "main_roles", "rating"]
# Ratings are summed as exact decimals, so that equal means are equal whatever the order.
RATING_DECIMAL = "decimal(28,18)"
#: Pairs of people in the same film that a task counts.
TASK_PAIRS = 500_000


def live_shards(films_raw: DataFrame, skip: Sequence[str] = SYSTEM_SHARDS) -> DataFrame:
    """Rows of every shard except the named system shards."""
    return films_raw.filter(~F.col("shard").isin(list(skip)))


def _patch_frame(spark: SparkSession, patches) -> DataFrame | None:
    if patches is None:
        return None
    if isinstance(patches, Mapping):
        if not patches:
            return None
        frame = literal_table(spark, list(patches.items()), "film_name STRING, patch STRING")
        return F.broadcast(frame)
    # A patch table: one patch per name, chosen deterministically.
    return patches.groupBy("film_name").agg(F.min("country").alias("patch"))


def prepare_films(
    films_raw: DataFrame,
    skip: Sequence[str] = SYSTEM_SHARDS,
    patches: Mapping[str, str] | DataFrame | None = None,
) -> DataFrame:
    """Clean scraped film records.

    Drop skipped shards, ``_id`` and ``shard``; drop rows with a missing field;
    ``film_time_min`` is the text before the first space when it is a plain
    decimal number, truncated, else the row drops; ``country`` loses every
    ``"... "`` then every ``", "`` and may then be patched by film name;
    ``main_roles`` loses every newline then every ``", ..."`` and empty results
    drop; ``genre`` loses every ``")\\n"``, ``"..."`` and space; ``rating`` and
    ``film_year`` are cast.
    """
    rows = live_shards(films_raw, skip).select(*RAW_FIELDS).na.drop("any")
    token = first_token("film_time")
    cleaned = rows.filter(plain_decimal(token)).select(
        "film_name",
        F.col("film_year").cast("int").alias("film_year"),
        token.cast("double").cast("int").alias("film_time_min"),
        strip_literals("country", "... ", ", ").alias("country"),
        "director",
        strip_literals("genre", ")\n", "...", " ").alias("genre"),
        strip_literals("main_roles", "\n", ", ...").alias("main_roles"),
        F.col("rating").cast("double").alias("rating"),
    ).filter(F.col("main_roles") != "")
    patch = _patch_frame(films_raw.sparkSession, patches)
    if patch is not None:
        cleaned = cleaned.join(patch, "film_name", "left").withColumn("country", F.coalesce("patch", "country"))
    return cleaned.select(*FILM_COLUMNS)


def _mean_rating() -> Column:
    """The mean of the ratings as written, divided before it becomes a double, so that equal means are equal."""
    exact_sum = F.sum(F.col("rating").cast(RATING_DECIMAL))
    return (exact_sum / F.count("rating")).cast("double").alias("mean_rating")


def _top(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(metric), F.asc(key)).limit(k)


def top_years_by_rating(films: DataFrame, k: int = 5) -> DataFrame:
    return _top(films.groupBy("film_year").agg(_mean_rating()), "mean_rating", "film_year", k)


def top_countries_in_year(films: DataFrame, year: int = 2011, k: int = 5) -> DataFrame:
    grouped = films.filter(F.col("film_year") == year).groupBy("country").agg(
        F.count(F.lit(1)).alias("film_count"), _mean_rating()
    )
    return _top(grouped, "film_count", "country", k)


def most_prolific_directors(films: DataFrame, first: int = 2010, last: int = 2020, k: int = 10) -> DataFrame:
    grouped = films.filter(F.col("film_year").between(first, last)).groupBy("director").agg(
        F.count(F.lit(1)).alias("film_count"), _mean_rating()
    )
    return _top(grouped, "film_count", "director", k)


def best_rated_directors(films: DataFrame, min_films: int = 3, k: int = 10) -> DataFrame:
    grouped = (
        films.groupBy("director")
        .agg(F.count(F.lit(1)).alias("film_count"), _mean_rating())
        .filter(F.col("film_count") >= min_films)
    )
    return _top(grouped, "mean_rating", "director", k)


def top_genres_by_rating(films: DataFrame, k: int = 10) -> DataFrame:
    """A film counts once in each listed genre item; items are not trimmed."""
    items = films.select(F.explode(split_list("genre", ",")).alias("genre"), "rating")
    grouped = items.groupBy("genre").agg(_mean_rating(), F.count(F.lit(1)).alias("film_count"))
    return _top(grouped, "mean_rating", "genre", k)


def country_year_matrix(
    films: DataFrame, first_year: int = 2000, last_year: int = 2020, k: int = 10
) -> DataFrame:
    """Films per year for the ``k`` countries with the most films overall.

    The top countries (a ``k``-row result) are kept by a semi join; the year
    grid comes from a ``sequence`` over those ``k`` rows.
    """
    totals = films.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    top = F.broadcast(_top(totals, "_n", "country", k).select("country"))
    counts = films.join(top, "country", "left_semi").groupBy("country", "film_year").agg(
        F.count(F.lit(1)).alias("film_count")
    )
    grid = top.select("country", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("film_year"))
    return grid.join(counts, ["country", "film_year"], "left").select(
        "country", "film_year", F.coalesce("film_count", F.lit(0)).cast("bigint").alias("film_count")
    )


def format_by_decade(films: DataFrame, feature_minutes: int = 60, split_year: int = 2010) -> DataFrame:
    """Features (longer than ``feature_minutes``) and serials per period label.

    The label is 2000 for every year up to and including ``split_year`` and
    2010 after it; it is a label, not ``year / 10``.
    """
    full = F.when(F.col("film_time_min") > feature_minutes, F.lit("y")).otherwise(F.lit("n"))
    decade = F.when(F.col("film_year") <= split_year, F.lit(2000)).otherwise(F.lit(2010))
    return films.groupBy(decade.alias("decade"), full.alias("full")).agg(F.count(F.lit(1)).alias("film_count"))


def top_actors(films: DataFrame, k: int = 10) -> DataFrame:
    items = films.select(F.explode(split_list("main_roles", ", ")).alias("main_roles"))
    return _top(items.groupBy("main_roles").agg(F.count(F.lit(1)).alias("film_count")), "film_count", "main_roles", k)


def film_people(films: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Filmography of every director and actor: films, years, mean rating and most frequent partner.

    Films equal in all columns are one. Partners are counted within each film's own list of
    people, which a film page bounds, so no busy person's films meet each other. A long list
    still makes many pairs, so these are dealt to tasks that count about ``task_pairs`` each.
    Most pairs share one film only. Of those, a person needs just the first other name of each film.
    """
    roles = split_list("main_roles", ", ")
    people = F.sort_array(F.filter(F.array_union(F.array("director"), roles), lambda name: name != ""))
    casts = cut_lineage(films.distinct().select("film_year", "rating", "director", roles.alias("roles"), people.alias("people")))
    named = casts.select("*", F.explode("people").alias("name"))
    totals = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.col("name") == F.col("director")).alias("directed"),
        F.count_if(F.array_contains("roles", F.col("name"))).alias("acted"),
        F.min("film_year").alias("first_year"),
        F.max("film_year").alias("last_year"),
        _mean_rating(),
    )
    pairs = casts.agg(F.sum(F.size("people") * (F.size("people") - 1.0) / 2)).first()[0] or 0
    met = named.select("name", F.explode("people").alias("partner")).filter("name < partner")
    often = met.repartition(int(pairs // task_pairs) + 1, "name", "partner").groupBy("name", "partner").agg(F.count(F.lit(1)).alias("shared")).filter("shared > 1")
    often = often.select(F.inline(F.array(F.struct("name", "partner", "shared"), F.struct(F.col("partner").alias("name"), F.col("name").alias("partner"), "shared"))))
    first, second = F.get("people", F.lit(0)), F.get("people", F.lit(1))
    once = named.select("name", F.when(F.col("name") == first, second).otherwise(first).alias("partner"), F.lit(1).alias("shared"))
    shared = often.unionByName(once.filter("partner IS NOT NULL"))
    best = shared.groupBy("name").agg(F.min(F.struct((-F.col("shared")).alias("less"), "partner")).alias("best"))
    return totals.join(best, "name", "left").select(
        *totals.columns, "best.partner", F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("shared_films")
    )


def top_lists(films: DataFrame) -> DataFrame:
    """The entries of every top list in one table, each with its films and their mean rating."""
    year, director = F.col("film_year"), F.col("director")
    genres = films.select(F.explode(split_list("genre", ",")).alias("key"), "rating")
    actors = films.select(F.explode(split_list("main_roles", ", ")).alias("key"), "rating")
    lists = [
        ("top_years_by_rating", films.select(year.alias("key"), "rating"), "mean_rating", 5, 1),
        ("top_countries_in_year", films.filter(year == 2011).select(F.col("country").alias("key"), "rating"), "film_count", 5, 1),
        ("most_prolific_directors", films.filter(year.between(2010, 2020)).select(director.alias("key"), "rating"), "film_count", 10, 1),
        ("best_rated_directors", films.select(director.alias("key"), "rating"), "mean_rating", 10, 3),
        ("top_genres_by_rating", genres, "mean_rating", 10, 1),
        ("top_actors", actors, "film_count", 10, 1),
    ]
    parts = []
    for name, rows, metric, k, least in lists:
        groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("film_count"), _mean_rating()).filter(F.col("film_count") >= least)
        place = F.row_number().over(Window.orderBy(F.desc(metric), "key"))
        parts.append(
            _top(groups, metric, "key", k).select(
                F.lit(name).alias("report"), place.alias("place"), F.col("key").cast("string").alias("subject"), "film_count", "mean_rating"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def film_analysis_report(spark: SparkSession, films_raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the catalogue once and write every report of it, replacing earlier ones."""
    films = cut_lineage(prepare_films(films_raw))
    replace_table(country_year_matrix(films), f"{out_dir}/country_year_matrix")
    replace_table(format_by_decade(films), f"{out_dir}/format_by_decade")
    return spark.read.parquet(replace_table(top_lists(films), f"{out_dir}/top_lists"))


def load_film_export(spark: SparkSession, root: str, skip: Sequence[str] = SYSTEM_SHARDS) -> DataFrame:
    """Raw film records from an export of JSON documents in one folder per shard."""
    fields = ", ".join(f"{c} STRING" for c in column_names("films_raw") if c != "shard")
    return read_shards(spark, root, fields, skip).select(*column_names("films_raw"))


def films_null_profile(films_raw: DataFrame, skip: Sequence[str] = SYSTEM_SHARDS) -> DataFrame:
    """Missing values per column (blank text is not missing), one aggregate pass."""
    rows = live_shards(films_raw, skip)
    columns = [c for c in rows.columns if c != "shard"]
    wide = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])
    return wide.select(F.inline(pairs))


def country_values(films_raw: DataFrame, skip: Sequence[str] = SYSTEM_SHARDS) -> DataFrame:
    """Distinct raw country strings (byte for byte, null included) and their rows."""
    return live_shards(films_raw, skip).groupBy("country").agg(F.count(F.lit(1)).alias("films"))


def duplicate_records(films_raw: DataFrame, skip: Sequence[str] = SYSTEM_SHARDS) -> DataFrame:
    """Raw records equal in every field but ``_id`` (missing values equal),
    one row per group of two or more copies, with ``copies``.

    Such records are the same page scraped twice; cleaning keeps them, so
    counts per director or country include the copies.
    """
    fields = [*RAW_FIELDS, "shard"]
    return (
        live_shards(films_raw, skip)
        .groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


# --- jobs over a folder of tables -------------------------------------------------


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_films(read_table(spark, data_dir, "films_raw"))


def prepare_films_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the catalogue and write it as ``;``-separated text with a header.

    Returns the cleaned rows themselves: the text has no way to tell an empty
    field from a missing one.
    """
    films = prepare_films(read_table(spark, data_dir, "films_raw"), patches=patches)
    write_delimited(films, f"{out_dir or job_folder(spark, 'prepare_films')}/films")
    return films


def film_analysis_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return film_analysis_report(spark, read_table(spark, data_dir, "films_raw"), out_dir or job_folder(spark, "film_analysis_report"))


def film_duplicate_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_records(read_table(spark, data_dir, "films_raw"))


def films_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return films_null_profile(read_table(spark, data_dir, "films_raw"))


def country_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_values(read_table(spark, data_dir, "films_raw"))


def top_years_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_years_by_rating(_films(spark, data_dir))


def top_countries_in_year_job(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    return top_countries_in_year(_films(spark, data_dir), year)


def most_prolific_directors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_prolific_directors(_films(spark, data_dir))


def best_rated_directors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_rated_directors(_films(spark, data_dir))


def top_genres_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_genres_by_rating(_films(spark, data_dir))


def country_year_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_matrix(_films(spark, data_dir))


def format_by_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_by_decade(_films(spark, data_dir))


def film_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_people(_films(spark, data_dir))


def top_actors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_actors(_films(spark, data_dir))


# --- reference SQL (DuckDB) ------------------------------------------------------

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in RAW_FIELDS)
FILMS_CTE = rf"""
raw AS (SELECT * FROM films_raw WHERE shard NOT IN ('admin', 'local')),
tok AS (SELECT *, split_part(film_time, ' ', 1) AS tok FROM raw WHERE {_NOT_NULL}),
cleaned AS (
  SELECT film_name, CAST(film_year AS INTEGER) AS film_year,
         CAST(trunc(CAST(tok AS DOUBLE)) AS INTEGER) AS film_time_min,
         replace(replace(country, '... ', ''), ', ', '') AS country, director,
         replace(replace(replace(genre, ')' || chr(10), ''), '...', ''), ' ', '') AS genre,
         replace(replace(main_roles, chr(10), ''), ', ...', '') AS main_roles,
         CAST(rating AS DOUBLE) AS rating
  FROM tok WHERE regexp_full_match(tok, '[0-9]+(\.[0-9]+)?')
),
films AS (SELECT * FROM cleaned WHERE main_roles <> '')"""

_MEAN = "CAST(sum(CAST(rating AS DECIMAL(28,18))) AS DOUBLE) / count(rating)"

PREPARE_FILMS_SQL = f"WITH {FILMS_CTE} SELECT * FROM films"

TOP_YEARS_BY_RATING_SQL = f"""WITH {FILMS_CTE}
SELECT film_year, {_MEAN} AS mean_rating FROM films GROUP BY film_year ORDER BY mean_rating DESC, film_year LIMIT 5"""

TOP_COUNTRIES_IN_YEAR_SQL = f"""WITH {FILMS_CTE}
SELECT country, count(*) AS film_count, {_MEAN} AS mean_rating FROM films WHERE film_year = 2011
GROUP BY country ORDER BY film_count DESC, country LIMIT 5"""

MOST_PROLIFIC_DIRECTORS_SQL = f"""WITH {FILMS_CTE}
SELECT director, count(*) AS film_count, {_MEAN} AS mean_rating FROM films WHERE film_year BETWEEN 2010 AND 2020
GROUP BY director ORDER BY film_count DESC, director LIMIT 10"""

BEST_RATED_DIRECTORS_SQL = f"""WITH {FILMS_CTE}
SELECT director, count(*) AS film_count, {_MEAN} AS mean_rating FROM films
GROUP BY director HAVING count(*) >= 3 ORDER BY mean_rating DESC, director LIMIT 10"""

TOP_GENRES_BY_RATING_SQL = f"""WITH {FILMS_CTE},
items AS (SELECT unnest(string_split(genre, ',')) AS genre, rating FROM films)
SELECT genre, {_MEAN} AS mean_rating, count(*) AS film_count FROM items
GROUP BY genre ORDER BY mean_rating DESC, genre LIMIT 10"""

COUNTRY_YEAR_MATRIX_SQL = f"""WITH {FILMS_CTE},
top AS (SELECT country FROM films GROUP BY country ORDER BY count(*) DESC, country LIMIT 10),
grid AS (SELECT country, CAST(unnest(range(2000, 2021)) AS INTEGER) AS film_year FROM top),
c AS (SELECT country, film_year, count(*) AS n FROM films GROUP BY ALL)
SELECT grid.country, grid.film_year, CAST(coalesce(c.n, 0) AS BIGINT) AS film_count
FROM grid LEFT JOIN c USING (country, film_year)"""

FORMAT_BY_DECADE_SQL = f"""WITH {FILMS_CTE}
SELECT CASE WHEN film_year <= 2010 THEN 2000 ELSE 2010 END AS decade,
       CASE WHEN film_time_min > 60 THEN 'y' ELSE 'n' END AS "full", count(*) AS film_count
FROM films GROUP BY ALL"""

TOP_ACTORS_SQL = f"""WITH {FILMS_CTE},
items AS (SELECT unnest(string_split(main_roles, ', ')) AS main_roles FROM films)
SELECT main_roles, count(*) AS film_count FROM items GROUP BY main_roles ORDER BY film_count DESC, main_roles LIMIT 10"""

FILM_PEOPLE_SQL = f"""WITH {FILMS_CTE},
f AS (SELECT *, row_number() OVER () AS film FROM (SELECT DISTINCT * FROM films)),
p AS (
  SELECT film, name, max(d) AS d, max(a) AS a FROM (
    SELECT film, director AS name, 1 AS d, 0 AS a FROM f UNION ALL SELECT film, unnest(string_split(main_roles, ', ')), 0, 1 FROM f
  ) WHERE name <> '' GROUP BY ALL
),
t AS (
  SELECT name, count(*) AS films, CAST(sum(d) AS BIGINT) AS directed, CAST(sum(a) AS BIGINT) AS acted,
         min(film_year) AS first_year, max(film_year) AS last_year, {_MEAN} AS mean_rating
  FROM p JOIN f USING (film) GROUP BY name
),
s AS (SELECT x.name, y.name AS partner, count(*) AS n FROM p x JOIN p y ON x.film = y.film AND x.name <> y.name GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, partner) = 1)
SELECT t.*, partner, coalesce(n, 0) AS shared_films FROM t LEFT JOIN b USING (name)"""

FILMS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing "
    f"FROM films_raw WHERE shard NOT IN ('admin', 'local')"
    for c in ["_id", *RAW_FIELDS]
)

COUNTRY_VALUES_SQL = """
SELECT country, count(*) AS films FROM films_raw WHERE shard NOT IN ('admin', 'local') GROUP BY country
"""

FILM_DUPLICATE_RECORDS_SQL = f"""
SELECT {", ".join(RAW_FIELDS)}, shard, count(*) AS copies FROM films_raw
WHERE shard NOT IN ('admin', 'local') GROUP BY ALL HAVING count(*) > 1
"""
