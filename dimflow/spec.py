"""Declared table specifications.

A ``TableSpec`` states, for one delivered file, its columns in file order with
a declared type, the text length limit of text columns, the tokens that stand
for a missing value, and the declared keys and references.  The typed load,
the CSV reader and the constraint checks all take their rules from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "text", "int", "date" or "decimal"
    length: int | None = None  # character limit of a text column
    precision: int | None = None  # decimal precision and scale
    scale: int | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == "text":
            return "string"
        if self.kind == "int":
            return "bigint"
        if self.kind == "date":
            return "date"
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    null_tokens: tuple[str, ...] = ()
    primary_key: str | None = None
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)


def text(name: str, length: int) -> Column:
    return Column(name, "text", length=length)


def integer(name: str) -> Column:
    return Column(name, "int")


def date(name: str) -> Column:
    return Column(name, "date")


def decimal(name: str, precision: int, scale: int) -> Column:
    return Column(name, "decimal", precision=precision, scale=scale)


# The six raw files of the film catalogue, with the types, lengths and keys
# their staging tables declare.
MOVIE = TableSpec(
    "movie",
    (
        text("id", 10),
        text("title", 200),
        integer("year"),
        date("date_published"),
        integer("duration"),
        text("country", 250),
        text("worldwide_gross_income", 30),
        text("languages", 200),
        text("production_company", 200),
    ),
    primary_key="id",
)

PEOPLE = TableSpec(
    "people",
    (
        text("id", 10),
        text("name", 100),
        integer("height"),
        date("date_of_birth"),
        text("known_for_movies", 100),
    ),
    null_tokens=("NULL",),
    primary_key="id",
)

GENRE = TableSpec(
    "genre",
    (text("movie_id", 10), text("genre", 20)),
    references=(("movie_id", "movie", "id"),),
)

RATINGS = TableSpec(
    "ratings",
    (
        text("movie_id", 10),
        decimal("avg_rating", 4, 2),
        integer("total_votes"),
        integer("median_rating"),
    ),
    references=(("movie_id", "movie", "id"),),
)

DIRECTOR_MAPPING = TableSpec(
    "director_mapping",
    (text("movie_id", 10), text("names_id", 10)),
    references=(("movie_id", "movie", "id"), ("names_id", "people", "id")),
)

ROLE_MAPPING = TableSpec(
    "role_mapping",
    (text("movie_id", 10), text("names_id", 10), text("category", 10)),
    references=(("movie_id", "movie", "id"), ("names_id", "people", "id")),
)

FILM_TABLES: tuple[TableSpec, ...] = (MOVIE, PEOPLE, GENRE, RATINGS, DIRECTOR_MAPPING, ROLE_MAPPING)
FILM_SPECS = {t.name: t for t in FILM_TABLES}
