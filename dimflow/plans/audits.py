"""Catalogue analyses and audits over the staged tables and the warehouse.

These answer questions the six reports leave open (genres per year, votes per
genre, credit sizes, genre co-occurrence, namesakes, income per company) and
audit the warehouse build itself (rating revisions, fact fan-out, films
without a fact row, substring against whole-member list matches).

All of them are grouped aggregations; where a key may be hot (one film, one
category, one genre) the aggregation is split into a partial per-task step
and a final step by Spark, and distinct counts are formed by grouping on the
(group, value) pair first rather than by collecting sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.money import parse_money
from dimflow.functions.stats import rounded_mean
from dimflow.operators.joins import join_dictionary, spread
from dimflow.operators.quality import union_all


def _counted(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Distinct non-NULL ``value`` per group, as a two-step aggregation."""
    pairs = df.where(F.col(value).isNotNull()).select(*group, value).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def genre_counts_by_year(wh) -> DataFrame:
    """Distinct films per exact genre and publication year, rated or not."""
    genres = wh.stage("genre").where(F.col("genre").isNotNull() & F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("id"), "genre").distinct()
    films = wh.stage("movie").where(F.col("id").isNotNull() & F.col("date_published").isNotNull()).select(
        "id", F.year("date_published").alias("year")).distinct()
    pairs = genres.join(films, "id").select("genre", "year", "id").distinct()
    out = pairs.groupBy("genre", "year").agg(F.count(F.lit(1)).cast("bigint").alias("num_movies"))
    return out.select("genre", F.col("year").cast("int"), "num_movies")


def kept_ratings(wh) -> DataFrame:
    """Ratings with all three measures whose film was delivered, each rating row once."""
    films = wh.stage("movie").where(F.col("id").isNotNull()).select(F.col("id").alias("movie_id")).distinct()
    return wh.stage("ratings").where(
        F.col("avg_rating").isNotNull() & F.col("total_votes").isNotNull() & F.col("median_rating").isNotNull()
    ).join(films, "movie_id", "left_semi")


def votes_by_genre(wh) -> DataFrame:
    """Rated films and total votes per genre; a rating counts once per genre of its film."""
    genres = wh.stage("genre").where(F.col("genre").isNotNull() & F.col("movie_id").isNotNull()).select(
        "movie_id", "genre").distinct()
    # Reduce ratings per film first: repeated rating rows each add their votes.
    per_film = kept_ratings(wh).groupBy("movie_id").agg(F.sum("total_votes").alias("_votes"))
    joined = per_film.join(genres, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("rated_films"),
        F.sum("_votes").cast("bigint").alias("total_votes"))


def credits_per_category(wh) -> DataFrame:
    """Rows, distinct films and distinct people per exact credit category, NULL its own group.

    Credits are dealt by person, so one shuffle serves their de-duplication and
    the count of people; films are reduced to pairs before they are shuffled.
    """
    none = F.lit(0).cast("bigint")
    per_person = spread(wh.credit_rows, "names_id").distinct().groupBy("category", "names_id").agg(F.count(F.lit(1)).alias("_n"))
    people = per_person.groupBy("category").agg(
        F.sum("_n").alias("credit_rows"), none.alias("films"), F.count("names_id").alias("people"))
    films = wh.credit_rows.select("category", "movie_id").distinct().groupBy("category").agg(
        none.alias("credit_rows"), F.count("movie_id").alias("films"), none.alias("people"))
    return people.unionByName(films).groupBy("category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("credit_rows", "films", "people")])


def people_film_counts(wh) -> DataFrame:
    """Per credited person id: distinct films and distinct categories."""
    credits = wh.credits.where(F.col("names_id").isNotNull())
    films = credits.select("names_id", "movie_id").distinct().groupBy("names_id").agg(
        F.count("movie_id").cast("bigint").alias("films"))
    cats = credits.select("names_id", "category").distinct().groupBy("names_id").agg(
        F.count("category").cast("bigint").alias("categories"))
    return films.join(cats, "names_id").select("names_id", "films", "categories")


def duration_by_genre(wh) -> DataFrame:
    """Mean duration per genre, each distinct (genre, film, duration) once."""
    genres = wh.stage("genre").where(F.col("genre").isNotNull() & F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("id"), "genre").distinct()
    films = wh.stage("movie").where(F.col("id").isNotNull() & F.col("duration").isNotNull()).select(
        "id", "duration").distinct()
    triples = genres.join(films, "id").select("genre", "id", "duration").distinct()
    per = triples.groupBy("genre").agg(
        F.count_distinct("id").alias("films"),
        F.sum(F.col("duration").cast("decimal(38,0)")).alias("_total"), F.count(F.lit(1)).alias("_count"))
    return per.select("genre", F.col("films").cast("bigint"),
                      rounded_mean(F.col("_total"), F.col("_count")).alias("average_duration"))


def film_income(wh) -> DataFrame:
    """Each dim_movie row's income text parsed to an exact amount, with a parsed flag."""
    amount, parsed = parse_money(F.col("worldwide_gross_income"))
    return wh.stage("movie").select("id", amount.alias("income"), parsed.alias("parsed"))


def income_quarantine(wh) -> DataFrame:
    """dim_movie rows whose income text is present but is not money."""
    amount, parsed = parse_money(F.col("worldwide_gross_income"))
    return wh.stage("movie").where(parsed == F.lit(False)).select("id", "worldwide_gross_income")


def company_income(wh) -> DataFrame:
    """Distinct films and total parsed income per exact production company."""
    amount, _ = parse_money(F.col("worldwide_gross_income"))
    rows = wh.stage("movie").where(F.col("production_company").isNotNull()).select(
        "production_company", "id", amount.alias("income"))
    totals = rows.groupBy("production_company").agg(F.sum("income").cast("decimal(25,2)").alias("total_income"))
    films = _counted(rows, ["production_company"], "id", "films")
    out = totals.join(films, "production_company", "left")
    return out.select("production_company", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                      "total_income")


def language_country_pairs(languages_bridge: DataFrame, countries_bridge: DataFrame) -> DataFrame:
    """Distinct films per (language, country) listed together on a film."""
    langs = languages_bridge.select("movie_id", "id_language")
    countries = countries_bridge.select("movie_id", "id_country")
    pairs = langs.join(countries, "movie_id").groupBy("id_language", "id_country").agg(
        F.count(F.lit(1)).alias("num_movies"))
    lnames = languages_bridge.select("id_language", F.col("language_name").alias("language")).distinct()
    cnames = countries_bridge.select("id_country", F.col("country_name").alias("country")).distinct()
    named = join_dictionary(join_dictionary(pairs, lnames, "id_language", "id_language", how="inner"),
                            cnames, "id_country", "id_country", how="inner")
    return named.select("language", "country", F.col("num_movies").cast("bigint"))


def genre_pairs(wh) -> DataFrame:
    """Distinct films holding both genres of each exact genre pair (genre_a < genre_b)."""
    rows = wh.stage("genre").where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull()).select(
        "movie_id", "genre").distinct()
    a = rows.select("movie_id", F.col("genre").alias("genre_a"))
    b = rows.select("movie_id", F.col("genre").alias("genre_b"))
    pairs = a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).cast("bigint").alias("num_movies"))


def ratings_revisions(wh) -> DataFrame:
    """Films with two or more rating rows: rows and distinct (rating, votes, median) triples."""
    rows = wh.stage("ratings").where(F.col("movie_id").isNotNull())
    triples = rows.groupBy("movie_id", "avg_rating", "total_votes", "median_rating").agg(
        F.count(F.lit(1)).alias("_n"))
    per = triples.groupBy("movie_id").agg(F.sum("_n").cast("bigint").alias("rating_rows"),
                                          F.count(F.lit(1)).cast("bigint").alias("distinct_ratings"))
    return per.where(F.col("rating_rows") >= 2)


def films_without_rating(wh) -> DataFrame:
    """Delivered film ids with no fact row, flagged when some rating row exists for them."""
    films = wh.stage("movie").where(F.col("id").isNotNull()).select("id").distinct()
    in_fact = wh.fact_rows.select(F.col("dim_movie_id").alias("id")).distinct()
    missing = films.join(in_fact, "id", "left_anti")
    rated = wh.stage("ratings").where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("id")).distinct().withColumn("_rated", F.lit(True))
    return missing.join(rated, "id", "left").select(
        "id", F.coalesce("_rated", F.lit(False)).alias("has_rating_row"))


def list_match_differences(wh) -> DataFrame:
    """List members linked to a film by substring matching but not as a whole member."""
    frames = []
    for list_name, sub, tok, ids, dim, key, name in (
        ("languages", wh.language_map, wh.language_map_token, "language_ids", "dim_languages", "id_language",
         "language_name"),
        ("country", wh.country_map, wh.country_map_token, "country_ids", "dim_countries", "id_country",
         "country_name"),
    ):
        # Both maps have one row a film, so its members are compared as arrays, without another shuffle.
        both = sub.where(F.col("movie_id").isNotNull()).join(tok.withColumnRenamed(ids, "_whole"), "movie_id", "left")
        only = both.select("movie_id", F.explode(F.array_except(ids, F.coalesce("_whole", F.array().cast("array<bigint>")))).alias("member_id"))
        named = join_dictionary(only, wh.table(dim).select(F.col(key).alias("member_id"),
                                                           F.col(name).alias("member_name")),
                                "member_id", "member_id", how="inner")
        frames.append(named.select(F.lit(list_name).alias("list_name"), "movie_id",
                                   F.col("member_id").cast("bigint"), "member_name"))
    return union_all(frames)


def fact_fanout_by_film(wh) -> DataFrame:
    """Per fact film: rating rows kept, film rows, genre rows, credit rows and fact rows."""
    fact = wh.fact_rows.groupBy(F.col("dim_movie_id").alias("movie_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
    ratings = wh.stage("ratings").where(
        F.col("avg_rating").isNotNull() & F.col("total_votes").isNotNull() & F.col("median_rating").isNotNull()
    ).groupBy("movie_id").agg(F.count(F.lit(1)).cast("bigint").alias("ratings_kept"))
    movies = wh.stage("movie").groupBy(F.col("id").alias("movie_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movie_rows"))
    genres = wh.stage("genre").groupBy("movie_id").agg(F.count(F.lit(1)).cast("bigint").alias("genre_rows"))
    credits = wh.credits.groupBy("movie_id").agg(F.count(F.lit(1)).cast("bigint").alias("credit_rows"))
    out = fact
    for part in (ratings, movies, genres, credits):
        out = out.join(part, "movie_id", "left")
    return out.select("movie_id", F.coalesce("ratings_kept", F.lit(0)).cast("bigint").alias("ratings_kept"),
                      F.coalesce("movie_rows", F.lit(0)).cast("bigint").alias("movie_rows"),
                      F.coalesce("genre_rows", F.lit(0)).cast("bigint").alias("genre_rows"),
                      F.coalesce("credit_rows", F.lit(0)).cast("bigint").alias("credit_rows"),
                      "fact_rows")


def namesake_groups(wh) -> DataFrame:
    """Exact names held by two or more distinct person ids."""
    names = wh.table("dim_names").where(F.col("name").isNotNull())
    per = _counted(names, ["name"], "id_dim_names", "person_count")
    return per.where(F.col("person_count") >= 2)

