"""Typed loads, CSV deliveries, keys, merges, checks and plan shapes."""

import pytest
from pyspark.sql import functions as F

from dimflow import films
from dimflow.operators.keys import assign_keys
from dimflow.operators.merge import merge_update
from dimflow.sources import typed_load
from dimflow.sources.csv_files import load_delivery, write_delivery
from dimflow.spec import GENRE, RATINGS, TableSpec, text

from raw_tables import write_raw


def test_strict_load_fails_even_when_only_counting(spark):
    # Made-up ratings: one bad value in a column a count never reads.
    raw = spark.createDataFrame([("m1", "7.5", "10", "7"), ("m2", "high", "1", "1")],
                                "movie_id string, avg_rating string, total_votes string, median_rating string")
    with pytest.raises(Exception, match="does not convert"):
        typed_load.strict(raw, RATINGS).select("movie_id").count()
    assert typed_load.staged(raw, RATINGS).count() == 1
    assert [tuple(r) for r in typed_load.rejects(raw, RATINGS).collect()] == [
        ("ratings", "m2", "avg_rating", "high")]


@pytest.mark.parametrize("value,ok", [
    ("7.4", True), ("7.45", True), ("-1.5", True), ("", True), ("100.00", False), ("7,5", False),
    ("high", False), (" 7.4", False), ("7.456", False)])
def test_rating_conversion(spark, value, ok):
    raw = spark.createDataFrame([("m1", value, "1", "1")],
                                "movie_id string, avg_rating string, total_votes string, median_rating string")
    assert typed_load.staged(raw, RATINGS).count() == (1 if ok else 0)


def test_csv_delivery_round_trip_keeps_empty_text_and_null(spark, tmp_path):
    spec = TableSpec("notes", (text("a", 50), text("b", 50)))
    # Made-up values with separators, quotes, edge spaces, line breaks and Unicode.
    rows = [("x, y", 'say "hi"'), (" lead", "trail "), ("", None), (None, ""), ("line\nbreak", "é 中文"),
            ("x, y", 'say "hi"')]
    df = spark.createDataFrame(rows, "a string, b string")
    write_delivery(df, str(tmp_path / "notes"))
    back = load_delivery(spark, str(tmp_path / "notes"), spec, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_round_trip_job(spark, data_root):
    for r in films.csv_round_trip(spark, f"{data_root}/odd").collect():
        assert r["rows_in"] == r["rows_back"] and r["rows_differing"] == 0, r


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("t"))
    one = {r["v"]: r["k"] for r in assign_keys(df.repartition(1), "k", ["v"], partitions=3).collect()}
    many = {r["v"]: r["k"] for r in assign_keys(df.repartition(13), "k", ["v"], partitions=11).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))
    assert all(one[v] == v + 1 for v in one)


def test_merge_update(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "id string, v bigint")
    source = spark.createDataFrame([("a", None), ("b", 20), ("z", 99)], "id string, v bigint")
    got = sorted(map(tuple, merge_update(target, source, "id", {"v": "v"}).collect()), key=repr)
    assert got == sorted([("a", None), ("b", 20), (None, 3), ("c", 4)], key=repr)
    twice = spark.createDataFrame([("a", 5), ("a", 6)], "id string, v bigint")
    with pytest.raises(Exception, match="several rows"):
        merge_update(target, twice, "id", {"v": "v"}).count()


def test_approximate_counts_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from dimflow.plans import reports
    from dimflow.plans.warehouse import Warehouse
    wh = Warehouse(spark, folder)
    full = reports._films_per_member(wh, "country_ids", "dim_countries", "id_country", "country_name", "country")
    exact = {r["country"]: r["num_movies"] for r in full.collect()}
    approx = {r["country"]: r["num_movies"] for r in reports.films_by_country_approx(wh).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n, (country, n, approx[country])


def test_substring_matching_plan_has_no_nested_loop(spark, data_root):
    plan = films.country_map(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_token_arrays_are_subsets_of_substring_arrays(spark, data_root):
    folder = f"{data_root}/odd"
    sub = {r["movie_id"]: set(r["country_ids"]) for r in films.country_map(spark, folder).collect()}
    for r in films.country_map_token(spark, folder).collect():
        assert set(r["country_ids"]) <= sub[r["movie_id"]]


def test_fact_fanout_law(spark, data_root):
    from dimflow.plans.warehouse import Warehouse
    wh = Warehouse(spark, f"{data_root}/odd")
    people = wh.dim_names.groupBy(F.col("id_dim_names").alias("names_id")).count()
    per_credit = wh.credits.join(people, "names_id", "left").select(
        "movie_id", F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)).alias("w"))
    credit_weight = per_credit.groupBy("movie_id").agg(F.sum("w").alias("cw"))
    fan = films.fact_fanout_by_film(spark, f"{data_root}/odd").join(credit_weight, "movie_id", "left")
    bad = fan.where(F.col("fact_rows") != F.col("ratings_kept") * F.col("movie_rows")
                    * F.greatest(F.col("genre_rows"), F.lit(1)) * F.greatest(F.coalesce("cw", F.lit(0)), F.lit(1)))
    assert bad.count() == 0


def test_csv_fields_that_need_it_are_enclosed(spark, tmp_path):
    values = ["plain", " lead", "trail ", 'a "b"', "a,b", "two\nlines", "", None, "é\t"]
    write_delivery(spark.createDataFrame([(v, "x") for v in values], "movie_id string, genre string").coalesce(1), str(tmp_path / "genre"))
    text = next((tmp_path / "genre").glob("part*")).read_text()
    assert text == 'movie_id,genre\nplain,x\n" lead",x\n"trail ",x\n"a ""b""",x\n"a,b",x\n"two\nlines",x\n"",x\n,x\n"é\t",x\n'
    assert [r.movie_id for r in load_delivery(spark, str(tmp_path / "genre"), GENRE, multi_line=True).collect()] == values
    raw = load_delivery(spark, str(tmp_path / "genre"), GENRE, keep_damaged=True)
    assert [r.movie_id for r in typed_load.staged(raw, GENRE).collect()] == [v for v in values if v != "two\nlines"]
    assert [r.bad_value for r in typed_load.rejects(raw, GENRE).collect()] == ['"two', 'lines",x']


def test_csv_lines_with_broken_quotes_are_rejected(spark, tmp_path):
    (tmp_path / "genre").mkdir()
    (tmp_path / "genre" / "part.csv").write_text('movie_id,genre\r\ntt1,"Drama\r\ntt2,"Dra"ma\r\ntt3,Dra"ma\r\ntt4,"a,b"\r\n')  # damaged on purpose
    raw = load_delivery(spark, str(tmp_path / "genre"), GENRE, keep_damaged=True)
    assert [tuple(r) for r in typed_load.staged(raw, GENRE).collect()] == [("tt4", "a,b")]
    assert sorted(r.bad_value for r in typed_load.rejects(raw, GENRE).collect()) == ['tt1,"Drama', 'tt2,"Dra"ma', 'tt3,Dra"ma']


def test_csv_lines_with_a_wrong_number_of_fields_are_rejected(spark, tmp_path):
    (tmp_path / "genre").mkdir()
    (tmp_path / "genre" / "part.csv").write_text("movie_id,genre\ntt1,Drama\ntt2,Drama,EXTRA\ntt3\n")
    raw = load_delivery(spark, str(tmp_path / "genre"), GENRE, keep_damaged=True)
    assert [tuple(r) for r in typed_load.staged(raw, GENRE).collect()] == [("tt1", "Drama")]
    assert sorted((r.column_name, r.bad_value) for r in typed_load.rejects(raw, GENRE).collect()) == [("(line)", "tt2,Drama,EXTRA"), ("(line)", "tt3")]
    with pytest.raises(Exception, match="genre"):
        typed_load.strict(raw, GENRE).count()
