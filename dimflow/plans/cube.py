"""Rated films, votes and mean rating by genre, country and publication year, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.stats import hundredths, rounded_mean_hundredths
from dimflow.operators.joins import join_dictionary
from dimflow.plans.audits import kept_ratings


def ratings_cube(wh) -> DataFrame:
    """One row per combination of genre, country and year, NULL standing for all films.

    Ratings are first summed per film.  A film then gives one row for each of
    its values and for NULL in every dimension, so it counts once in every total
    that it belongs to, however many of its values do.
    """
    ratings = kept_ratings(wh).groupBy("movie_id").agg(
        F.sum("total_votes").alias("_votes"), F.sum(hundredths(F.col("avg_rating")).cast("bigint")).alias("_total"), F.count(F.lit(1)).alias("_count"))

    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("movie_id").isNotNull() & F.col(name).isNotNull()).groupBy("movie_id").agg(F.collect_set(name).alias(name))

    keys = wh.country_map.select("movie_id", F.explode(F.array_distinct("country_ids")).alias("id_country"))
    countries = join_dictionary(keys, wh.dim_countries, "id_country", "id_country", how="inner")
    years = wh.stage("movie").select(F.col("id").alias("movie_id"), F.year("date_published").alias("year"))
    films = ratings.join(values(wh.stage("genre"), "genre"), "movie_id", "left")
    films = films.join(values(countries.withColumnRenamed("country_name", "country"), "country"), "movie_id", "left")
    films = films.join(values(years, "year"), "movie_id", "left")
    for name, kind in (("genre", "string"), ("country", "string"), ("year", "int")):
        whole = F.array(F.lit(None).cast(kind))
        films = films.withColumn(name, F.explode(F.concat(F.coalesce(name, F.array().cast(f"array<{kind}>")), whole)))
    return films.groupBy("genre", "country", "year").agg(
        F.count(F.lit(1)).alias("rated_films"), F.sum("_votes").cast("bigint").alias("total_votes"),
        rounded_mean_hundredths(F.sum("_total"), F.sum("_count")).alias("avg_rating"))
