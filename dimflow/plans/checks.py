"""Declared constraints of the film warehouse, checked as distributed queries.

The staging tables and the warehouse declare primary keys, unique columns,
references, NOT NULL dictionary names and text lengths.  Parquet enforces
none of them, so each is a query that returns its violations.  A strict build
stops on rows that do not convert (a text that is too long is one) and on
missing dictionary names; repeated keys and orphans do not stop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.quality import duplicate_keys, length_violations, null_rows, orphans, union_all
from dimflow.sources import typed_load
from dimflow.spec import FILM_TABLES

# (table label, warehouse table or staged input, column, primary key?)
KEY_COLUMNS = (
    ("movie", "stage:movie", "id", True),
    ("people", "stage:people", "id", True),
    ("dim_movie", "dim_movie", "id", True),
    ("dim_names", "dim_names", "id_dim_names", True),
    ("dim_genre", "dim_genre", "id_genre", True),
    ("dim_category", "dim_category", "id_dim_category", True),
    ("fact_ratings", "fact_ratings", "fact_ratings_id", True),
    ("dim_languages", "dim_languages", "id_language", True),
    ("dim_countries", "dim_countries", "id_country", True),
    ("dim_languages", "dim_languages", "language_name", False),
    ("dim_countries", "dim_countries", "country_name", False),
)

# (child label, child source, child column, parent source, parent column)
REFERENCES = (
    ("genre", "stage:genre", "movie_id", "stage:movie", "id"),
    ("ratings", "stage:ratings", "movie_id", "stage:movie", "id"),
    ("director_mapping", "stage:director_mapping", "movie_id", "stage:movie", "id"),
    ("role_mapping", "stage:role_mapping", "movie_id", "stage:movie", "id"),
    ("director_mapping", "stage:director_mapping", "names_id", "stage:people", "id"),
    ("role_mapping", "stage:role_mapping", "names_id", "stage:people", "id"),
    ("fact_ratings", "fact_rows", "dim_movie_id", "film_rows", "id"),
    ("fact_ratings", "fact_rows", "dim_genre_id", "dim_genre", "id_genre"),
    ("fact_ratings", "fact_rows", "dim_names_id", "dim_names", "id_dim_names"),
    ("fact_ratings", "fact_rows", "dim_category_id", "dim_category", "id_dim_category"),
)


def _source(wh, ref: str) -> DataFrame:
    if ref.startswith("stage:"):
        return wh.stage(ref.split(":", 1)[1])
    return wh.table(ref)


def check_unique(wh) -> DataFrame:
    """Repeated values (and NULL primary keys) of every declared key and unique column."""
    return union_all([duplicate_keys(_source(wh, src), label, col, primary)
                      for label, src, col, primary in KEY_COLUMNS])


def check_foreign_keys(wh) -> DataFrame:
    """Child values with no parent, for the ten declared references."""
    by_child: dict[tuple[str, str], list[tuple[str, DataFrame, str]]] = {}
    for label, child, col, parent, pcol in REFERENCES:
        by_child.setdefault((label, child), []).append((col, _source(wh, parent), pcol))
    return union_all([orphans(_source(wh, child), label, references) for (label, child), references in by_child.items()])


def check_not_null(wh) -> DataFrame:
    """Missing values feeding the two NOT NULL dictionary name columns."""
    return null_rows(wh.stage("genre"), "genre", "genre").unionByName(
        null_rows(wh.credits, "credits", "category"))


def check_lengths(wh) -> DataFrame:
    """Text values of the six raw files longer than their declared length."""
    return union_all([length_violations(wh.raw(t.name), t) for t in FILM_TABLES])


def validate_inputs(wh) -> DataFrame:
    """Per raw file: rows read and rows the declared schema rejects."""
    return union_all([typed_load.load_summary(wh.raw(t.name), t) for t in FILM_TABLES])


class FailedChecks(ValueError):
    """Raised by a strict build; ``failures`` holds (check, table, failing rows) of every failed check."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        super().__init__("checks failed: " + "; ".join(f"{check} of {table}: {rows} rows" for check, table, rows in failures))


def failed_checks(wh) -> list[tuple[str, str, int]]:
    """Every failed check of a strict build: (check, table, failing rows).

    ``typed_load`` counts raw rows that do not convert, per input file, and
    ``not_null`` the rows without a name for the genre and category dictionaries.
    """
    loads = validate_inputs(wh).select(F.lit("typed_load"), "table_name", "rows_rejected")
    names = check_not_null(wh).select(F.lit("not_null"), "table_name", "null_rows")
    return [tuple(row) for row in loads.union(names).collect() if row[2]]  # one row for each of eight checks


def require_clean(wh) -> None:
    """Finish all checks, and raise ``FailedChecks`` if any has failed."""
    failures = failed_checks(wh)
    if failures:
        raise FailedChecks(failures)
