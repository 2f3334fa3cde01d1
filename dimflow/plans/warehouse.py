"""The film warehouse as one lazily built DataFrame graph.

``Warehouse`` turns the six raw deliveries into the staged tables, the
combined credits, six dimensions and the ratings fact.  Each table is a
cached property, so a job pays only for what it reads.  Pass ``staged`` to
build from already written staging tables instead of converting the raw text
again.

Plan notes:

* Dictionaries get dense keys in binary name order from
  ``operators.keys.assign_keys`` (range-partitioned, never one task).
* Language and country lists are encoded by ``operators.lists.substring_map``,
  an equi-join over substrings of distinct list pieces instead of a nested
  loop over films x members.
* The fact resolves dictionary keys on the genre and credit rows before the
  fan-out, and joins credits to the rated films with ``salted_join`` because
  one film may hold a large share of all credits.  The same join keeps films
  without credits, so neither side is read again for them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.joins import join_dictionary, salted_join, spread
from dimflow.operators.keys import assign_keys, build_dictionary
from dimflow.operators.lists import bridge, list_dictionary, substring_map, token_map
from dimflow.operators.quality import union_all
from dimflow.sources import typed_load
from dimflow.sources.csv_files import load_delivery
from dimflow.sources.raw import read_raw
from dimflow.session import checkpoint_root
from dimflow.spec import FILM_SPECS, FILM_TABLES

WAREHOUSE_TABLES = ("dim_movie", "dim_names", "dim_genre", "dim_category", "dim_languages", "dim_countries",
                    "fact_ratings")
FACT_ORDER = ["dim_movie_id", "dim_genre_id", "dim_names_id", "dim_category_id", "avg_rating", "total_votes",
              "median_rating"]
DIRECTOR = "Director"


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str | None = None,
                 staged: dict[str, DataFrame] | None = None, raw_format: str = "parquet",
                 known: dict[str, DataFrame] | None = None):
        """``raw_format`` is ``parquet`` (one ``<table>.parquet`` per input) or
        ``csv`` (one CSV delivery folder ``<table>`` per input, bound by position).
        ``known`` holds dictionaries of an earlier build whose keys stay valid."""
        self.spark = spark
        self.raw_dir = raw_dir
        self.raw_format = raw_format
        self._staged = dict(staged or {})
        self._known = dict(known or {})

    # -- raw and staged -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if self.raw_format == "csv":
            return load_delivery(self.spark, f"{self.raw_dir.rstrip('/')}/{name}", FILM_SPECS[name], keep_damaged=True)
        return read_raw(self.spark, self.raw_dir, FILM_SPECS[name])

    def stage(self, name: str) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = typed_load.staged(self.raw(name), FILM_SPECS[name])
        return self._staged[name]

    @cached_property
    def load_rejects(self) -> DataFrame:
        return union_all([typed_load.rejects(self.raw(t.name), t) for t in FILM_TABLES])

    @cached_property
    def credit_rows(self) -> DataFrame:
        """Director links and cast roles together, repeats included."""
        directors = self.stage("director_mapping").select("movie_id", "names_id", F.lit(DIRECTOR).alias("category"))
        roles = self.stage("role_mapping").select("movie_id", "names_id", "category")
        return directors.unionByName(roles)

    @cached_property
    def credits(self) -> DataFrame:
        return self.credit_rows.distinct()

    # -- dimensions -----------------------------------------------------
    @cached_property
    def dim_names(self) -> DataFrame:
        return self.stage("people").select(
            F.col("id").alias("id_dim_names"), "name", "height", "date_of_birth", "known_for_movies"
        )

    @cached_property
    def dim_genre(self) -> DataFrame:
        return build_dictionary(self.stage("genre"), "genre", "id_genre", "genre_name",
                                self._known.get("dim_genre"))

    @cached_property
    def dim_category(self) -> DataFrame:
        # The category set of the credits, read without de-duplicating the credits.
        roles = self.stage("role_mapping").select("category")
        directors = self.stage("director_mapping").select(F.lit(DIRECTOR).alias("category")).limit(1)
        return build_dictionary(roles.unionByName(directors), "category", "id_dim_category", "category",
                                self._known.get("dim_category"))

    @cached_property
    def dim_languages(self) -> DataFrame:
        return list_dictionary(self.stage("movie"), "languages", "id_language", "language_name",
                               known=self._known.get("dim_languages"))

    @cached_property
    def dim_countries(self) -> DataFrame:
        return list_dictionary(self.stage("movie"), "country", "id_country", "country_name",
                               known=self._known.get("dim_countries"))

    # -- list maps -------------------------------------------------------
    @cached_property
    def language_map(self) -> DataFrame:
        return substring_map(self.stage("movie"), "id", "languages", self.dim_languages, "id_language",
                             "language_name", "language_ids").withColumnRenamed("id", "movie_id")

    @cached_property
    def country_map(self) -> DataFrame:
        return substring_map(self.stage("movie"), "id", "country", self.dim_countries, "id_country",
                             "country_name", "country_ids").withColumnRenamed("id", "movie_id")

    @cached_property
    def language_map_token(self) -> DataFrame:
        return token_map(self.stage("movie"), "id", "languages", self.dim_languages, "id_language",
                         "language_name", "language_ids").withColumnRenamed("id", "movie_id")

    @cached_property
    def country_map_token(self) -> DataFrame:
        return token_map(self.stage("movie"), "id", "country", self.dim_countries, "id_country",
                         "country_name", "country_ids").withColumnRenamed("id", "movie_id")

    @cached_property
    def dim_movie(self) -> DataFrame:
        films = spread(self.stage("movie").drop("languages", "country"), "id")
        langs = self.language_map.where(F.col("movie_id").isNotNull()).withColumnRenamed("movie_id", "id")
        countries = self.country_map.where(F.col("movie_id").isNotNull()).withColumnRenamed("movie_id", "id")
        return films.join(langs, "id", "left").join(countries, "id", "left").select(
            "id", "title", "year", "date_published", "duration", "worldwide_gross_income", "production_company",
            "language_ids", "country_ids",
        )

    @property
    def film_rows(self) -> DataFrame:
        """Films for results that need no list keys: ``dim_movie`` has one row for each staged film row."""
        return self.stage("movie")

    @cached_property
    def film_languages_bridge(self) -> DataFrame:
        return bridge(self.dim_movie, "id", "language_ids", self.dim_languages, "id_language", "language_name")

    @cached_property
    def film_countries_bridge(self) -> DataFrame:
        return bridge(self.dim_movie, "id", "country_ids", self.dim_countries, "id_country", "country_name")

    # -- fact --------------------------------------------------------------
    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows before numbering."""
        ratings = self.stage("ratings").where(
            F.col("avg_rating").isNotNull() & F.col("total_votes").isNotNull() & F.col("median_rating").isNotNull()
        )
        films = self.stage("movie").select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull())
        genres = join_dictionary(self.stage("genre").where(F.col("movie_id").isNotNull()),
                                 self.dim_genre, "genre", "genre_name", how="left")
        genres = genres.select("movie_id", F.col("id_genre").alias("dim_genre_id"))
        # Written once to the shared checkpoint folder: numbering the fact runs the
        # last join below twice, first to find its ranges.
        checkpoint_root(self.spark)
        rated = ratings.join(films, "movie_id").join(genres, "movie_id", "left").checkpoint(eager=True)

        people = self.dim_names.select(F.col("id_dim_names").alias("names_id"),
                                       F.col("id_dim_names").alias("dim_names_id")).where(F.col("names_id").isNotNull())
        # Hot films and people show in the raw links, without de-duplicating the credits for it.
        links = self.stage("director_mapping").select("movie_id", "names_id").unionByName(
            self.stage("role_mapping").select("movie_id", "names_id"))
        credits = self.credit_rows.where(F.col("movie_id").isNotNull())
        credits = salted_join(credits, people, ["names_id"], "left", hot_in=links, distinct=True)
        credits = join_dictionary(credits, self.dim_category, "category", "category", how="left")
        credits = credits.select("movie_id", "dim_names_id", F.col("id_dim_category").alias("dim_category_id"))

        # A film without credits stays, with neither person nor category.
        return salted_join(credits, rated, ["movie_id"], "right", hot_in=links).select(
            "avg_rating", "total_votes", "median_rating", F.col("movie_id").alias("dim_movie_id"),
            "dim_genre_id", "dim_names_id", "dim_category_id")

    @cached_property
    def fact_ratings(self) -> DataFrame:
        return assign_keys(self.fact_rows, "fact_ratings_id", FACT_ORDER)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
