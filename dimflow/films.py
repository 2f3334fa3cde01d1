"""Film-catalogue jobs, one function per job, each taking ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the six raw deliveries (``movie``,
``people``, ``genre``, ``ratings``, ``director_mapping``, ``role_mapping``)
as Parquet tables of text columns.  Each function builds what it needs from
those files with Spark and returns a DataFrame; the jobs that write tables
(``build_warehouse``, ``run_reports``, ``csv_round_trip``) write under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.plans import audits, checks, cube, deliveries, history, jobs, reports, teams, versions
from dimflow.plans.warehouse import Warehouse
from dimflow.session import work_dir
from dimflow.sources.csv_files import load_delivery, write_delivery
from dimflow.spec import FILM_TABLES


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse(spark, raw_dir)


# -- typed loads and quarantine -------------------------------------------------


def stage_movie(spark, raw_dir):
    return _wh(spark, raw_dir).stage("movie")


def stage_names(spark, raw_dir):
    return _wh(spark, raw_dir).stage("people")


def stage_genre(spark, raw_dir):
    return _wh(spark, raw_dir).stage("genre")


def stage_ratings(spark, raw_dir):
    return _wh(spark, raw_dir).stage("ratings")


def stage_director_mapping(spark, raw_dir):
    return _wh(spark, raw_dir).stage("director_mapping")


def stage_role_mapping(spark, raw_dir):
    return _wh(spark, raw_dir).stage("role_mapping")


def load_rejects(spark, raw_dir):
    return _wh(spark, raw_dir).load_rejects


def validate_inputs(spark, raw_dir):
    return checks.validate_inputs(_wh(spark, raw_dir))


def check_lengths(spark, raw_dir):
    return checks.check_lengths(_wh(spark, raw_dir))


def check_unique(spark, raw_dir):
    return checks.check_unique(_wh(spark, raw_dir))


def check_foreign_keys(spark, raw_dir):
    return checks.check_foreign_keys(_wh(spark, raw_dir))


def check_not_null(spark, raw_dir):
    return checks.check_not_null(_wh(spark, raw_dir))


def csv_round_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write each raw table as a CSV delivery, load it back by position, count differences."""
    wh = _wh(spark, raw_dir)
    folder = work_dir(spark, "csv_round_trip")
    frames = []
    for spec in FILM_TABLES:
        raw = wh.raw(spec.name)
        path = f"{folder}/{spec.name}"
        write_delivery(raw, path)
        back = load_delivery(spark, path, spec, multi_line=True)
        # Per distinct row value: copies in the input and in the read-back.
        tagged = raw.withColumn("_in", F.lit(1)).withColumn("_back", F.lit(0)).unionByName(
            back.withColumn("_in", F.lit(0)).withColumn("_back", F.lit(1)))
        per_value = tagged.groupBy(*spec.column_names).agg(F.sum("_in").alias("_in"), F.sum("_back").alias("_back"))
        frames.append(per_value.agg(
            F.lit(spec.name).alias("table_name"),
            F.sum("_in").cast("bigint").alias("rows_in"),
            F.sum("_back").cast("bigint").alias("rows_back"),
            F.count_if(F.col("_in") != F.col("_back")).cast("bigint").alias("rows_differing"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- warehouse tables -------------------------------------------------------------


def credits(spark, raw_dir):
    return _wh(spark, raw_dir).credits


def dim_movie(spark, raw_dir):
    return _wh(spark, raw_dir).dim_movie


def dim_names(spark, raw_dir):
    return _wh(spark, raw_dir).dim_names


def dim_genre(spark, raw_dir):
    return _wh(spark, raw_dir).dim_genre


def dim_category(spark, raw_dir):
    return _wh(spark, raw_dir).dim_category


def dim_languages(spark, raw_dir):
    return _wh(spark, raw_dir).dim_languages


def dim_countries(spark, raw_dir):
    return _wh(spark, raw_dir).dim_countries


def fact_ratings(spark, raw_dir):
    return _wh(spark, raw_dir).fact_ratings


def language_map(spark, raw_dir):
    return _wh(spark, raw_dir).language_map


def country_map(spark, raw_dir):
    return _wh(spark, raw_dir).country_map


def language_map_token(spark, raw_dir):
    return _wh(spark, raw_dir).language_map_token


def country_map_token(spark, raw_dir):
    return _wh(spark, raw_dir).country_map_token


def film_languages_bridge(spark, raw_dir):
    return _wh(spark, raw_dir).film_languages_bridge


def film_countries_bridge(spark, raw_dir):
    return _wh(spark, raw_dir).film_countries_bridge


def _merge_token_keys(spark: SparkSession, raw_dir: str, column: str) -> DataFrame:
    base = work_dir(spark, "merge_token_keys")
    _wh(spark, raw_dir).dim_movie.write.parquet(f"{base}/dim_movie")
    versions.publish(spark, base, {"dim_movie": f"{base}/dim_movie"})
    return jobs.merge_token_keys(spark, raw_dir, base, column)


def merge_token_languages(spark, raw_dir):
    """Publish dim_movie, then replace the language keys of matched films by whole-member matches."""
    return _merge_token_keys(spark, raw_dir, "language_ids")


def merge_token_countries(spark, raw_dir):
    """Publish dim_movie, then replace the country keys of matched films by whole-member matches."""
    return _merge_token_keys(spark, raw_dir, "country_ids")


def build_warehouse(spark, raw_dir):
    return jobs.build_warehouse(spark, raw_dir, jobs.default_base(spark, raw_dir))


def _built(spark: SparkSession, raw_dir: str) -> str:
    """The folder of the published warehouse of ``raw_dir``, built first if needed."""
    base = jobs.default_base(spark, raw_dir)
    if jobs.published(spark, base) is None:
        jobs.build_warehouse(spark, raw_dir, base)
    return base


def run_reports(spark, raw_dir):
    """Run the six reports on the published warehouse of ``raw_dir``."""
    return jobs.run_reports(spark, _built(spark, raw_dir))


def strict_build(spark, raw_dir):
    """Build only if every check passes; returns the checks that failed, so no rows if the tables were written."""
    failures = []
    try:
        jobs.build_warehouse(spark, raw_dir, work_dir(spark, "strict_build"), strict=True)
    except checks.FailedChecks as error:
        failures = error.failures
    return spark.createDataFrame(failures, "check_name string, table_name string, failing_rows bigint")


# -- later deliveries ---------------------------------------------------------------


def _delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/delivery_lines.parquet")


def load_csv_delivery(spark, raw_dir):
    """Load the next delivery's lines as six staged tables, and keep damaged lines apart."""
    records = deliveries.load_lines(_delivery(spark, raw_dir), work_dir(spark, "csv_delivery"))
    return records.select("line_id", "table_name", "field_values", "reject_reason")


def refresh_warehouse(spark, raw_dir):
    """Apply the next delivery to a branch of the published warehouse; returns the new fact's rows."""
    branch = work_dir(spark, "refreshed_warehouse")
    versions.publish(spark, branch, jobs.published(spark, _built(spark, raw_dir)).paths)
    refreshed = deliveries.refresh(spark, branch, _delivery(spark, raw_dir), raw_dir)
    return refreshed.read(spark, "fact_ratings").drop("fact_ratings_id")


def report_history(spark, raw_dir):
    """Report on the published warehouse, then on a fresh build that includes the next delivery; both runs stay."""
    base = work_dir(spark, "report_history")
    history.add_run(spark, base, jobs.published(spark, _built(spark, raw_dir)))
    deliveries.build_with(spark, base, _delivery(spark, raw_dir), raw_dir)
    history.add_run(spark, base, jobs.published(spark, base))
    return history.read_history(spark, base)


# -- reports ----------------------------------------------------------------------


def report_duration_by_country(spark, raw_dir):
    return reports.duration_by_country(_wh(spark, raw_dir))


def report_income_by_year(spark, raw_dir):
    return reports.income_by_year(_wh(spark, raw_dir))


def report_top_people(spark, raw_dir):
    return reports.top_people(_wh(spark, raw_dir))


def report_films_by_country(spark, raw_dir):
    return reports.films_by_country(_wh(spark, raw_dir))


def report_top_genres(spark, raw_dir):
    return reports.top_genres(_wh(spark, raw_dir))


def report_rating_bands(spark, raw_dir):
    return reports.rating_bands(_wh(spark, raw_dir))


def duration_by_country_per_film(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.duration_by_country_per_film(wh, wh.country_map_token)


def top_people_per_film(spark, raw_dir):
    return reports.top_people_per_film(_wh(spark, raw_dir))


def top_genres_per_film(spark, raw_dir):
    return reports.top_genres_per_film(_wh(spark, raw_dir))


def films_by_country_token(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.films_by_country_token(wh, wh.country_map_token)


def duration_by_language(spark, raw_dir):
    return reports.duration_by_language(_wh(spark, raw_dir))


def top_directors(spark, raw_dir):
    return reports.top_directors(_wh(spark, raw_dir))


def top_actors(spark, raw_dir):
    return reports.top_actors(_wh(spark, raw_dir))


def films_by_language(spark, raw_dir):
    return reports.films_by_language(_wh(spark, raw_dir))


def films_by_country_approx(spark, raw_dir):
    return reports.films_by_country_approx(_wh(spark, raw_dir))


def income_by_year_country(spark, raw_dir):
    return reports.income_by_year_country(_wh(spark, raw_dir))


def rating_bands_by_genre(spark, raw_dir):
    return reports.rating_bands_by_genre(_wh(spark, raw_dir))


# -- analyses and audits ------------------------------------------------------------


def genre_counts_by_year(spark, raw_dir):
    return audits.genre_counts_by_year(_wh(spark, raw_dir))


def votes_by_genre(spark, raw_dir):
    return audits.votes_by_genre(_wh(spark, raw_dir))


def credits_per_category(spark, raw_dir):
    return audits.credits_per_category(_wh(spark, raw_dir))


def people_film_counts(spark, raw_dir):
    return audits.people_film_counts(_wh(spark, raw_dir))


def duration_by_genre(spark, raw_dir):
    return audits.duration_by_genre(_wh(spark, raw_dir))


def income_quarantine(spark, raw_dir):
    """Films whose income text is present but is not money, kept aside for review."""
    return audits.income_quarantine(_wh(spark, raw_dir))


def company_income(spark, raw_dir):
    return audits.company_income(_wh(spark, raw_dir))


def film_income(spark, raw_dir):
    return audits.film_income(_wh(spark, raw_dir))


def language_country_pairs(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return audits.language_country_pairs(wh.film_languages_bridge, wh.film_countries_bridge)


def genre_pairs(spark, raw_dir):
    return audits.genre_pairs(_wh(spark, raw_dir))


def ratings_revisions(spark, raw_dir):
    return audits.ratings_revisions(_wh(spark, raw_dir))


def films_without_rating(spark, raw_dir):
    return audits.films_without_rating(_wh(spark, raw_dir))


def list_match_differences(spark, raw_dir):
    return audits.list_match_differences(_wh(spark, raw_dir))


def fact_fanout_by_film(spark, raw_dir):
    return audits.fact_fanout_by_film(_wh(spark, raw_dir))


def recurring_teams(spark, raw_dir):
    return teams.recurring_teams(_wh(spark, raw_dir))


def collaboration_distance(spark, raw_dir):
    return teams.collaboration_distance(_wh(spark, raw_dir))


def ratings_cube(spark, raw_dir):
    return cube.ratings_cube(_wh(spark, raw_dir))


def delivery_changes(spark, raw_dir):
    """What the next delivery would change, value by value; the warehouse stays as it is."""
    return deliveries.changes(_wh(spark, raw_dir), _delivery(spark, raw_dir))


def namesake_groups(spark, raw_dir):
    return audits.namesake_groups(_wh(spark, raw_dir))
