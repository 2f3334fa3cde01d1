"""Large tables are shuffled as rarely and as narrowly as the result allows."""

import re
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dimflow.operators.joins import MAX_HOT_KEYS_CONF, ROWS_PER_BUCKET_CONF, SAMPLE_FRACTION_CONF, salted_join
from dimflow.operators.lists import substring_map, token_map
from dimflow.operators.quality import orphans
from dimflow.plans.audits import credits_per_category, list_match_differences
from dimflow.plans.reports import top_people, top_people_per_film
from dimflow.plans.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("match,expected", [
    (substring_map, {"a": [1, 1, 2, 3], "b": [1, 2], None: [3]}),
    (token_map, {"a": [1, 2, 3], "b": [2]})])
def test_list_keys_shuffle_each_row_once(spark, match, expected):
    rows = spark.createDataFrame([("a", "Niger, USA"), ("a", "Nigeria"), ("b", "Nigeria,"), (None, "USA"), ("c", None)], "id string, list string")
    members = spark.createDataFrame([(1, "Niger"), (2, "Nigeria"), (3, "USA")], "key bigint, name string")
    found = match(rows, "id", "list", members, "key", "name", "keys")
    assert {r["id"]: r["keys"] for r in found.collect()} == expected
    assert plan(found).split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("salted", [False, True])
def test_repeats_go_in_the_shuffle_of_the_join(spark, salted):
    big = spark.range(3000).select((F.col("id") % 3).alias("k"), (F.col("id") % 5).alias("v"))
    small = spark.createDataFrame([(0, "x"), (0, "y"), (1, "z")], "k bigint, w string")
    for key, value in ((ROWS_PER_BUCKET_CONF, "20"), (SAMPLE_FRACTION_CONF, "1.0"), (MAX_HOT_KEYS_CONF, "50")):
        if salted:
            spark.conf.set(key, value)
    try:
        joined = salted_join(big, small, ["k"], "left", distinct=True)
        assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, big.distinct().join(small, "k", "left").collect()), key=repr)
    finally:
        for key in (ROWS_PER_BUCKET_CONF, SAMPLE_FRACTION_CONF, MAX_HOT_KEYS_CONF):
            spark.conf.unset(key)


def test_category_sizes_do_not_copy_credits_per_count(spark):
    directors = spark.createDataFrame([("m1", "p1"), ("m1", "p1"), ("m2", "p1")], "movie_id string, names_id string")
    roles = spark.createDataFrame([("m1", "p2", "actor"), ("m1", None, "actor"), (None, "p2", None)], "movie_id string, names_id string, category string")
    sizes = credits_per_category(Warehouse(spark, staged={"director_mapping": directors, "role_mapping": roles}))
    assert {tuple(r) for r in sizes.collect()} == {("Director", 2, 2, 1), ("actor", 2, 1, 1), (None, 1, 0, 1)}
    assert "Expand" not in plan(sizes)


def test_films_stay_dealt_over_all_partitions(spark):
    rows = [(f"m{i % 50}", f"film {i}", "English, French", "USA") for i in range(60)]
    films = spark.createDataFrame(rows, "id string, title string, languages string, country string").selectExpr(
        "*", "2019 year", "date'2019-01-01' date_published", "90 duration", "'$ 1' worldwide_gross_income", "'x' production_company")
    found = Warehouse(spark, staged={"movie": films}).dim_movie
    assert found.count() == 60
    # Merged partitions would make the sorts of a task grow with the table.
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("match", [substring_map, token_map])
def test_list_keys_stay_dealt_over_all_partitions(spark, match):
    rows = spark.createDataFrame([(f"m{i}", "Niger, USA") for i in range(50)], "id string, list string")
    members = spark.createDataFrame([(1, "Niger"), (2, "USA")], "key bigint, name string")
    found = match(rows, "id", "list", members, "key", "name", "keys")
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_match_differences_do_not_shuffle_single_members(spark):
    rows = [("a", "English", "Nigeria, Niger"), ("a", "English", "USA"), ("b", "Old English, English", "Nigeria"), ("c", None, None), (None, "Old English", "Nigeria")]
    films = spark.createDataFrame(rows, "id string, languages string, country string")
    found = list_match_differences(Warehouse(spark, staged={"movie": films}))
    assert sorted((r.list_name, r.movie_id, r.member_name) for r in found.collect()) == [("country", "b", "Niger")]
    assert not re.search(r"hashpartitioning\([^)]*member_id", plan(found))


def test_people_are_dealt_by_name_once(spark):
    fact = [("p1", "m1", "8.00"), ("p1", "m1", "8.00"), ("p2", "m1", "6.00"), ("p2", "m2", "5.00"), ("p3", "m2", "9.00"), (None, "m1", "1.00")]
    fact = spark.createDataFrame([(p, m, Decimal(r)) for p, m, r in fact], "dim_names_id string, dim_movie_id string, avg_rating decimal(4,2)")
    names = spark.createDataFrame([("p1", "Ann"), ("p2", "Ann"), ("p3", "Bo")], "id_dim_names string, name string")
    wh = SimpleNamespace(fact_rows=fact, film_rows=spark.createDataFrame([("m1",), ("m2",)], "id string"), table={"dim_names": names}.get)
    for report, mean in ((top_people, "6.75"), (top_people_per_film, "6.33")):
        found = report(wh, films_above=1)
        assert [(r[0], str(r[1]), r[2]) for r in found.collect()] == [("Ann", mean, 2)]
        assert len(re.findall(r"hashpartitioning\(name#", plan(found).split("== Initial Plan ==")[-1])) == 1


def test_references_of_a_table_are_checked_in_one_pass(spark):
    child = spark.range(6).select((F.col("id") % 3).alias("a"), F.when(F.col("id") > 0, F.col("id").cast("string")).alias("b"))
    numbers = spark.createDataFrame([(0,), (1,), (1,), (None,)], "k bigint")
    texts = spark.createDataFrame([("1",), ("2",), ("3",), ("5",)], "k string")
    found = orphans(child, "t", [("a", numbers, "k"), ("b", texts, "k")])
    assert plan(found).split("== Initial Plan ==")[-1].count("Range (0, 6") == 1
    assert sorted(map(tuple, found.collect())) == [("t", "a", "2", 2), ("t", "b", "4", 1)]


@pytest.mark.parametrize("per_bucket", [None, "2"])
def test_fact_reads_credits_once_and_keeps_films_without_any(spark, per_bucket):
    text = "movie_id string, names_id string"
    staged = {
        "movie": spark.createDataFrame([("m1",), ("m2",), ("m3",), ("m3",), (None,)], "id string"),
        "people": spark.createDataFrame([("p1", "Ann"), ("p1", "Ann"), ("p2", "Bo"), (None, "Cy")], "id string, name string").selectExpr("*", "1 height", "null date_of_birth", "'' known_for_movies"),
        "genre": spark.createDataFrame([("m1", "Drama"), ("m1", "Crime"), ("m2", None)], "movie_id string, genre string"),
        "ratings": spark.createDataFrame([(m, Decimal("7.00"), 1, 1) for m in ("m1", "m2", "m3", "m4", None)], "movie_id string, avg_rating decimal(4,2), total_votes bigint, median_rating bigint"),
        "director_mapping": spark.createDataFrame([("m1", "p1"), ("m1", "p1"), (None, "p1"), ("m4", "p2")], text),
        "role_mapping": spark.createDataFrame([("m1", "p2", "actor"), ("m1", "gone", "actor"), ("m2", None, None)], f"{text}, category string"),
    }
    if per_bucket:
        spark.conf.set(ROWS_PER_BUCKET_CONF, per_bucket)
        spark.conf.set(SAMPLE_FRACTION_CONF, "1.0")
    try:
        fact = Warehouse(spark, staged=staged).fact_rows
        credits = [("p1", 1), ("p1", 1), ("p2", 2), (None, 2)]
        expected = [("m1", genre, *credit) for genre in (1, 2) for credit in credits] + [("m2", None, None, None)] + [("m3", None, None, None)] * 2
        found = fact.select("dim_movie_id", "dim_genre_id", "dim_names_id", "dim_category_id").collect()
        assert Counter(map(tuple, found)) == Counter(expected)
        assert "LeftAnti" not in plan(fact)
    finally:
        for key in (ROWS_PER_BUCKET_CONF, SAMPLE_FRACTION_CONF):
            spark.conf.unset(key)
