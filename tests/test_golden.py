"""A seven-film catalogue with hand-derived warehouse tables and reports.

Every row here is made up for the test.  It covers quoting-free but awkward
values: overlapping country names (Niger/Nigeria), a language that contains
another (Malay/Malayalam), the text NULL in a list, a repeated director link,
a rating with a missing measure, a rating of an unknown film, a credit of an
unknown person, a band gap value (3.95) and foreign-currency income.
"""

from decimal import Decimal

import pytest

from dimflow.plans import reports
from dimflow.plans.warehouse import Warehouse

from raw_tables import write_raw

MOVIE = (["id", "title", "year", "date_published", "duration", "country", "worldwide_gross_income", "languages",
          "production_company"], [
    ("m1", 'Alpha, Part "One"', "2017", "2017-03-01", "100", "USA, Nigeria", "$ 1,000", "English, French", "Acme"),
    ("m2", "Beta", "2017", "2018-06-15", "130", "USA", "$250.50", "Malayalam", "Acme"),
    ("m3", "Gamma", "2019", "2019-12-31", "90", "Niger", "INR 500", "Malay", None),
    ("m4", "Dune Road", "2019", "2019-01-01", None, "USA", "NULL", "NULL", "Bolt"),
    ("m5", "Echo", "2020", "2020-01-01", "80", "USA,USA", "$ 7", "English", "Bolt"),
    ("m6", "Fable", "2018", "2018-02-02", "95", None, None, None, None),
    ("m7", "Grove", "2016", "2016-12-31", "70", "France", None, "French", "Bolt"),
])
PEOPLE = (["id", "name", "height", "date_of_birth", "known_for_movies"], [
    ("n1", "Ann", "170", "1970-01-02", "m1"),
    ("n2", "Bo", "NULL", "NULL", "NULL"),
    ("n3", "Ann", "NULL", "NULL", "NULL"),
])
GENRE = (["movie_id", "genre"], [
    ("m1", "Drama"), ("m1", "Action"), ("m2", "Drama"), ("m3", "Comedy"), ("m4", "Drama"), ("m5", "Action"),
    ("m6", "Horror"),
])
RATINGS = (["movie_id", "avg_rating", "total_votes", "median_rating"], [
    ("m1", "8.00", "100", "8"), ("m2", "7.50", "50", "7"), ("m3", "7.00", "10", "7"), ("m4", "3.95", "5", "4"),
    ("m5", "5.00", "20", "5"), ("m6", "2.00", None, "2"), ("m7", "3.90", "8", "4"), ("m9", "9.00", "1", "9"),
])
DIRECTORS = (["movie_id", "names_id"], [("m1", "n1"), ("m1", "n1"), ("m2", "n3")])
ROLES = (["movie_id", "names_id", "category"], [
    ("m1", "n1", "actress"), ("m1", "n2", "actor"), ("m3", "n2", "actor"), ("m5", "n9", "actor"),
])


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    folder = write_raw(spark, tmp_path_factory.mktemp("golden"), {
        "movie": MOVIE, "people": PEOPLE, "genre": GENRE, "ratings": RATINGS,
        "director_mapping": DIRECTORS, "role_mapping": ROLES,
    })
    return Warehouse(spark, folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dictionaries(wh):
    assert rows(wh.dim_genre.orderBy("id_genre")) == [(1, "Action"), (2, "Comedy"), (3, "Drama"), (4, "Horror")]
    assert rows(wh.dim_category.orderBy("id_dim_category")) == [(1, "Director"), (2, "actor"), (3, "actress")]
    assert rows(wh.dim_countries.orderBy("id_country")) == [(1, "France"), (2, "Niger"), (3, "Nigeria"), (4, "USA")]
    assert rows(wh.dim_languages.orderBy("id_language")) == [
        (1, "English"), (2, "French"), (3, "Malay"), (4, "Malayalam"), (5, "NULL")]


def test_credits_and_fact(wh):
    assert wh.credits.count() == 6
    fact = wh.fact_ratings
    per_film = dict(rows(fact.groupBy("dim_movie_id").count()))
    assert per_film == {"m1": 6, "m2": 1, "m3": 1, "m4": 1, "m5": 1, "m7": 1}
    assert sorted(r[0] for r in fact.select("fact_ratings_id").collect()) == list(range(1, 12))
    m5 = fact.where("dim_movie_id = 'm5'").first()
    assert m5["dim_names_id"] is None and m5["dim_category_id"] == 2


def test_key_arrays(wh):
    got = {r["id"]: (r["country_ids"], r["language_ids"]) for r in wh.dim_movie.collect()}
    assert got == {
        "m1": ([2, 3, 4], [1, 2]), "m2": ([4], [3, 4]), "m3": ([2], [3]), "m4": ([4], [5]),
        "m5": ([4], [1]), "m6": (None, None), "m7": ([1], [2]),
    }
    token = {r["movie_id"]: r["country_ids"] for r in wh.country_map_token.collect()}
    assert token["m1"] == [3, 4]
    lang_token = {r["movie_id"]: r["language_ids"] for r in wh.language_map_token.collect()}
    assert lang_token["m2"] == [4]


def test_reports(wh):
    assert rows(reports.duration_by_country(wh)) == [
        ("USA", Decimal("104.29")), ("Niger", Decimal("100.00")), ("Nigeria", Decimal("100.00"))]
    assert rows(reports.income_by_year(wh)) == [
        (2017, Decimal("1000.00")), (2018, Decimal("250.50")), (2019, None)]
    assert rows(reports.top_people(wh, films_above=1)) == [
        ("Ann", Decimal("7.90"), 2), ("Bo", Decimal("7.67"), 2)]
    assert rows(reports.films_by_country(wh)) == [("USA", 4), ("Niger", 2), ("France", 1), ("Nigeria", 1)]
    assert rows(reports.top_genres(wh)) == [("Drama", 5), ("Action", 3), ("Comedy", 1)]
    assert rows(reports.rating_bands(wh)) == [
        ("1.0-3.9 (Low)", 1), ("4.0-6.9 (Medium)", 1), ("7.0-10.0 (High)", 3), (None, 1)]


def test_intended_readings(wh):
    assert rows(reports.duration_by_country_per_film(wh, wh.country_map_token)) == [
        ("USA", Decimal("115.00")), ("Nigeria", Decimal("100.00"))]
    assert rows(reports.top_people_per_film(wh, films_above=1)) == [
        ("Ann", Decimal("7.75"), 2), ("Bo", Decimal("7.50"), 2)]
    assert rows(reports.films_by_country_token(wh, wh.country_map_token)) == [
        ("USA", 4), ("France", 1), ("Niger", 1), ("Nigeria", 1)]
    assert rows(reports.top_genres_per_film(wh)) == [("Drama", 3), ("Action", 1), ("Comedy", 1)]
