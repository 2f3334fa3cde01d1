"""The six warehouse reports and their intended (per-film, whole-member) readings.

Every function takes a warehouse-like object with ``table(name)`` returning
one of the seven warehouse tables, ``fact_rows``, the fact without need of its
row numbers, and ``film_rows``, the films without need of their list keys (a
``Warehouse`` built from raw files or a ``PublishedWarehouse`` read from
storage), and returns a small DataFrame.

Plan shape, chosen for very large fact tables:

* The fact is first reduced per film (or per film and person, or per film and
  genre) with partial aggregation, so the hot film that holds a large share
  of the fact rows is combined map-side and never lands whole in one task.
  Only then is it joined to ``dim_movie`` and ``dim_names`` (one row per
  film or person, a shuffle join on well spread keys) and to the dictionary
  dimensions (broadcast after a size check).
* A film that appears on several ``dim_movie`` rows contributes each of them,
  which the join of the per-film aggregate to ``dim_movie`` reproduces by
  multiplying counts and sums instead of rows.
* Means are exact: integer sums and counts, rounded half up at the end.
* Year filters are written as ``date_published`` ranges so that they reach
  the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.money import parse_money
from dimflow.functions.stats import band, hundredths, rounded_mean, rounded_mean_hundredths
from dimflow.operators.joins import join_dictionary, spread
from dimflow.operators.topk import top_k

RATING_ABOVE = 7
TOP_K = 10
GENRE_TOP_K = 5
FILMS_ABOVE = 5
REPORT_YEARS = (2017, 2019)
HOME_COUNTRY = "USA"


def _years(first: int, last: int) -> Column:
    """date_published within the calendar years first..last, as a pushable range."""
    d = F.col("date_published")
    return (d >= F.lit(dt.date(first, 1, 1))) & (d < F.lit(dt.date(last + 1, 1, 1)))


def _movie_rows(wh) -> DataFrame:
    return wh.table("dim_movie").where(F.col("id").isNotNull())


def _film_rows(wh) -> DataFrame:
    return wh.film_rows.where(F.col("id").isNotNull())


# -- duration reports ----------------------------------------------------------


def _duration_by_list(wh, ids_col: str, dim_name: str, key: str, name: str, out: str,
                      rating_above=RATING_ABOVE, k=TOP_K) -> DataFrame:
    fact = wh.fact_rows.where(F.col("avg_rating") > F.lit(rating_above))
    per_film = fact.groupBy("dim_movie_id").agg(F.count(F.lit(1)).alias("_n"))
    films = _movie_rows(wh).where(F.col("duration").isNotNull()).select(
        F.col("id").alias("dim_movie_id"), "duration", ids_col)
    rows = per_film.join(films, "dim_movie_id").select(
        "_n", "duration", F.explode(F.col(ids_col)).alias(key))
    # One row per (member, duration) before the dictionary lookup keeps the join small.
    rows = rows.groupBy(key).agg(
        F.sum(F.col("duration").cast("decimal(38,0)") * F.col("_n")).alias("_total"),
        F.sum("_n").alias("_count"))
    named = join_dictionary(rows, wh.table(dim_name).select(key, name), key, key, how="inner")
    result = named.select(F.col(name).alias(out),
                          rounded_mean(F.col("_total"), F.col("_count")).alias("average_movie_duration"))
    return top_k(result, "average_movie_duration", k, [out])


def duration_by_country(wh, rating_above=RATING_ABOVE, k=TOP_K) -> DataFrame:
    """Top countries by mean duration over fact rows rated above ``rating_above``.

    A film counts once per fact row, per ``dim_movie`` row and per element of
    its country key array, as the fact grain implies.
    """
    return _duration_by_list(wh, "country_ids", "dim_countries", "id_country", "country_name", "country",
                             rating_above, k)


def duration_by_language(wh, rating_above=RATING_ABOVE, k=TOP_K) -> DataFrame:
    """As ``duration_by_country``, over the language key arrays."""
    return _duration_by_list(wh, "language_ids", "dim_languages", "id_language", "language_name", "language",
                             rating_above, k)


def duration_by_country_per_film(wh, country_map_token: DataFrame, rating_above=RATING_ABOVE,
                                 k=TOP_K) -> DataFrame:
    """Mean duration per whole-member country, each (film, duration) counted once."""
    rated = (wh.fact_rows.where(F.col("avg_rating") > F.lit(rating_above))
             .select(F.col("dim_movie_id").alias("movie_id")).distinct())
    films = _movie_rows(wh).where(F.col("duration").isNotNull()).select(
        F.col("id").alias("movie_id"), "duration").distinct()
    members = country_map_token.select("movie_id", F.explode("country_ids").alias("id_country"))
    rows = films.join(rated, "movie_id", "left_semi").join(members, "movie_id").select(
        "id_country", "movie_id", "duration").distinct()
    per = rows.groupBy("id_country").agg(
        F.sum(F.col("duration").cast("decimal(38,0)")).alias("_total"), F.count(F.lit(1)).alias("_count"))
    named = join_dictionary(per, wh.table("dim_countries").select("id_country", "country_name"),
                            "id_country", "id_country", how="inner")
    result = named.select(F.col("country_name").alias("country"),
                          rounded_mean(F.col("_total"), F.col("_count")).alias("average_movie_duration"))
    return top_k(result, "average_movie_duration", k, ["country"])


# -- income ---------------------------------------------------------------------


def _income_rows(wh) -> DataFrame:
    """dim_movie rows with an income text and a publication date, one row per country element."""
    films = wh.table("dim_movie").where(
        F.col("worldwide_gross_income").isNotNull() & F.col("date_published").isNotNull())
    amount, _ = parse_money(F.col("worldwide_gross_income"))
    return films.select(F.year("date_published").alias("year"), amount.alias("income"),
                        F.explode("country_ids").alias("id_country"))


def income_by_year(wh, country=HOME_COUNTRY, years=REPORT_YEARS) -> DataFrame:
    """Worldwide income of films listing ``country`` (exact name), per publication year.

    Text that is not money adds nothing; a year whose counted rows hold no
    amount shows NULL.  The fact table is not read.
    """
    films = wh.table("dim_movie").where(
        F.col("worldwide_gross_income").isNotNull() & _years(*years))
    amount, _ = parse_money(F.col("worldwide_gross_income"))
    rows = films.select(F.year("date_published").alias("year"), amount.alias("income"),
                        F.explode("country_ids").alias("id_country"))
    home = wh.table("dim_countries").where(F.col("country_name") == F.lit(country)).select("id_country")
    rows = join_dictionary(rows, home, "id_country", "id_country", how="inner")
    out = rows.groupBy("year").agg(F.sum("income").cast("decimal(25,2)").alias("total_income"))
    return out.select(F.col("year").cast("int"), "total_income").orderBy("year")


def income_by_year_country(wh) -> DataFrame:
    """Worldwide income per country and publication year, for every pair that occurs."""
    rows = _income_rows(wh).groupBy("id_country", "year").agg(F.sum("income").alias("total_income"))
    named = join_dictionary(rows, wh.table("dim_countries").select("id_country", "country_name"),
                            "id_country", "id_country", how="inner")
    # Several keys never share a name, so one row per (name, year) already.
    return named.select(F.col("country_name").alias("country"), F.col("year").cast("int"),
                        F.col("total_income").cast("decimal(25,2)"))


# -- people ---------------------------------------------------------------------


def _people_ratings(wh, categories: list[str] | None) -> DataFrame:
    """Per (person id, film): sum of rating hundredths and rows, times the film's dim_movie rows."""
    fact = wh.fact_rows.where(F.col("avg_rating").isNotNull() & F.col("dim_names_id").isNotNull())
    if categories is not None:
        chosen = wh.table("dim_category").where(F.col("category").isin(*categories)).select(
            F.col("id_dim_category").alias("dim_category_id"))
        fact = join_dictionary(fact, chosen, "dim_category_id", "dim_category_id", how="inner")
    per = fact.groupBy("dim_names_id", "dim_movie_id").agg(
        F.sum(hundredths(F.col("avg_rating")).cast("bigint")).alias("_total"), F.count(F.lit(1)).alias("_count"))
    movie_rows = _film_rows(wh).groupBy(F.col("id").alias("dim_movie_id")).agg(F.count(F.lit(1)).alias("_m"))
    return per.join(movie_rows, "dim_movie_id").select(
        "dim_names_id", "dim_movie_id", (F.col("_total") * F.col("_m")).alias("_total"),
        (F.col("_count") * F.col("_m")).alias("_count"))


def _top_names(per_film: DataFrame, wh, name_out: str, mean_out: str, films_above: int, k: int) -> DataFrame:
    names = wh.table("dim_names").where(F.col("id_dim_names").isNotNull()).select(
        F.col("id_dim_names").alias("dim_names_id"), "name")
    # Dealt by name once, for namesakes on the same film as well as for the totals.
    joined = spread(per_film.join(names, "dim_names_id").select("name", "dim_movie_id", "_total", "_count"), "name")
    per_name_film = joined.groupBy("name", "dim_movie_id").agg(
        F.sum("_total").alias("_total"), F.sum("_count").alias("_count"))
    per_name = per_name_film.groupBy("name").agg(
        F.sum("_total").alias("_total"), F.sum("_count").alias("_count"),
        F.count(F.lit(1)).alias("movie_count"))
    result = per_name.where(F.col("movie_count") > F.lit(films_above)).select(
        F.col("name").alias(name_out),
        rounded_mean_hundredths(F.col("_total"), F.col("_count")).alias(mean_out),
        F.col("movie_count").cast("bigint"))
    return top_k(result, mean_out, k, [name_out])


def top_people(wh, films_above=FILMS_ABOVE, k=TOP_K) -> DataFrame:
    """Top names by mean fact rating among names on more than ``films_above`` distinct rated films.

    Every credit counts (directors too) and namesakes merge, as the report
    groups by name.  The mean is weighted by fact rows.
    """
    return _top_names(_people_ratings(wh, None), wh, "actor_name", "avg_rating_per_actor", films_above, k)


def top_directors(wh, films_above=FILMS_ABOVE, k=TOP_K) -> DataFrame:
    """As ``top_people``, over fact rows of the 'Director' category only."""
    return _top_names(_people_ratings(wh, ["Director"]), wh, "director_name", "avg_rating_per_director",
                      films_above, k)


def top_actors(wh, films_above=FILMS_ABOVE, k=TOP_K) -> DataFrame:
    """As ``top_people``, over fact rows of the exact categories 'actor' and 'actress'."""
    return _top_names(_people_ratings(wh, ["actor", "actress"]), wh, "actor_name", "avg_rating_per_actor",
                      films_above, k)


def top_people_per_film(wh, films_above=FILMS_ABOVE, k=TOP_K) -> DataFrame:
    """As ``top_people``, with each distinct (film, rating) of a name counted once."""
    fact = wh.fact_rows.where(F.col("avg_rating").isNotNull() & F.col("dim_names_id").isNotNull())
    pairs = fact.select("dim_names_id", "dim_movie_id", "avg_rating").distinct()
    films = _film_rows(wh).select(F.col("id").alias("dim_movie_id")).distinct()
    names = wh.table("dim_names").where(F.col("id_dim_names").isNotNull()).select(
        F.col("id_dim_names").alias("dim_names_id"), "name")
    named = pairs.join(films, "dim_movie_id", "left_semi").join(names, "dim_names_id").select("name", "dim_movie_id", "avg_rating")
    # Dealt by name once, for the distinct ratings as well as for the counts.
    per_name_film = spread(named, "name").distinct().groupBy("name", "dim_movie_id").agg(
        F.sum(hundredths(F.col("avg_rating"))).alias("_total"), F.count(F.lit(1)).alias("_count"))
    agg = per_name_film.groupBy("name").agg(
        F.sum("_total").alias("_total"), F.sum("_count").alias("_count"), F.count(F.lit(1)).alias("movie_count"))
    result = agg.where(F.col("movie_count") > F.lit(films_above)).select(
        F.col("name").alias("actor_name"),
        rounded_mean_hundredths(F.col("_total"), F.col("_count")).alias("avg_rating_per_actor"),
        F.col("movie_count").cast("bigint"))
    return top_k(result, "avg_rating_per_actor", k, ["actor_name"])


# -- countries and languages ------------------------------------------------------


def _films_per_member(wh, ids_col: str, dim_name: str, key: str, name: str, out: str) -> DataFrame:
    rows = _movie_rows(wh).select("id", F.explode(ids_col).alias(key)).distinct()
    per = rows.groupBy(key).agg(F.count(F.lit(1)).alias("num_movies"))
    named = join_dictionary(per, wh.table(dim_name).select(key, name), key, key, how="inner")
    return named.select(F.col(name).alias(out), F.col("num_movies").cast("bigint"))


def films_by_country(wh, k=TOP_K) -> DataFrame:
    """Top countries by distinct films, rated or not, under the stored (substring) key arrays."""
    return top_k(_films_per_member(wh, "country_ids", "dim_countries", "id_country", "country_name", "country"),
                 "num_movies", k, ["country"])


def films_by_language(wh) -> DataFrame:
    """Distinct films per language, every language reached by a key array."""
    return _films_per_member(wh, "language_ids", "dim_languages", "id_language", "language_name", "language")


def films_by_country_approx(wh, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct films for every country, from mergeable HyperLogLog++ sketches.

    The sketches combine map-side, so a country holding most films never
    gathers its ids in one task; the country set itself is exact.
    """
    rows = _movie_rows(wh).select("id", F.explode("country_ids").alias("id_country"))
    per = rows.groupBy("id_country").agg(F.approx_count_distinct("id", relative_error).alias("num_movies"))
    named = join_dictionary(per, wh.table("dim_countries").select("id_country", "country_name"),
                            "id_country", "id_country", how="inner")
    return named.select(F.col("country_name").alias("country"), F.col("num_movies").cast("double"))


def films_by_country_token(wh, country_map_token: DataFrame, k=TOP_K) -> DataFrame:
    """Top countries by distinct films, countries matched as whole list members."""
    rows = country_map_token.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.explode("country_ids").alias("id_country")).distinct()
    per = rows.groupBy("id_country").agg(F.count(F.lit(1)).alias("num_movies"))
    named = join_dictionary(per, wh.table("dim_countries").select("id_country", "country_name"),
                            "id_country", "id_country", how="inner")
    result = named.select(F.col("country_name").alias("country"), F.col("num_movies").cast("bigint"))
    return top_k(result, "num_movies", k, ["country"])


# -- genres and bands ---------------------------------------------------------------


def _genre_fact(wh, years) -> DataFrame:
    """Fact rows of films published in ``years``, reduced per (film, genre key), with dim_movie multiplicity."""
    per = wh.fact_rows.where(F.col("dim_genre_id").isNotNull()).groupBy(
        "dim_movie_id", "dim_genre_id").agg(F.count(F.lit(1)).alias("_n"))
    films = _film_rows(wh).where(_years(*years)).groupBy(F.col("id").alias("dim_movie_id")).agg(
        F.count(F.lit(1)).alias("_m"))
    return per.join(films, "dim_movie_id")


def top_genres(wh, years=REPORT_YEARS, k=GENRE_TOP_K) -> DataFrame:
    """Top genres by fact rows of films published in ``years`` (fact rows, not films)."""
    per = _genre_fact(wh, years).groupBy("dim_genre_id").agg(F.sum(F.col("_n") * F.col("_m")).alias("movie_count"))
    named = join_dictionary(per, wh.table("dim_genre"), "dim_genre_id", "id_genre", how="inner")
    result = named.select(F.col("genre_name").alias("genre"), F.col("movie_count").cast("bigint"))
    return top_k(result, "movie_count", k, ["genre"])


def top_genres_per_film(wh, years=REPORT_YEARS, k=GENRE_TOP_K) -> DataFrame:
    """Top genres by distinct films published in ``years``."""
    per = _genre_fact(wh, years).groupBy("dim_genre_id").agg(F.count(F.lit(1)).alias("movie_count"))
    named = join_dictionary(per, wh.table("dim_genre"), "dim_genre_id", "id_genre", how="inner")
    result = named.select(F.col("genre_name").alias("genre"), F.col("movie_count").cast("bigint"))
    return top_k(result, "movie_count", k, ["genre"])


def rating_bands(wh) -> DataFrame:
    """Distinct rated films per rating band, in label order with the NULL band last."""
    fact = wh.fact_rows
    per = fact.select(band(F.col("avg_rating")).alias("rating_group"), "dim_movie_id").distinct()
    out = per.groupBy("rating_group").agg(F.count(F.lit(1)).cast("bigint").alias("num_movies"))
    return out.orderBy(F.col("rating_group").asc_nulls_last())


def rating_bands_by_genre(wh) -> DataFrame:
    """Distinct rated films per (genre, rating band), the NULL band included."""
    fact = wh.fact_rows.where(F.col("dim_genre_id").isNotNull())
    per = fact.select("dim_genre_id", band(F.col("avg_rating")).alias("rating_group"), "dim_movie_id").distinct()
    counts = per.groupBy("dim_genre_id", "rating_group").agg(F.count(F.lit(1)).alias("num_movies"))
    named = join_dictionary(counts, wh.table("dim_genre"), "dim_genre_id", "id_genre", how="inner")
    return named.select(F.col("genre_name").alias("genre"), "rating_group",
                        F.col("num_movies").cast("bigint"))


# The six reports of the reporting job, in the order they are stored.
REPORTS = {
    "report_duration_by_country": duration_by_country,
    "report_income_by_year": income_by_year,
    "report_top_people": top_people,
    "report_films_by_country": films_by_country,
    "report_top_genres": top_genres,
    "report_rating_bands": rating_bands,
}
