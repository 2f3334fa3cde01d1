"""Jobs compute only what their results need."""

import pytest
from pyspark.sql import functions as F

from dimflow import films
from dimflow.plans import reports


@pytest.mark.parametrize("name", ["film_income", "income_quarantine", "company_income", "genre_counts_by_year", "duration_by_genre"])
def test_film_audits_match_no_lists(spark, data_root, name, monkeypatch):
    monkeypatch.setattr("dimflow.plans.warehouse.substring_map", lambda *_: pytest.fail("lists are matched"))
    getattr(films, name)(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", ["report_rating_bands", "report_top_genres", "report_top_people", "films_without_rating", "fact_fanout_by_film", "check_foreign_keys"])
def test_reports_do_not_number_the_fact(spark, data_root, name, monkeypatch):
    from dimflow.plans import warehouse

    monkeypatch.setattr(warehouse, "assign_keys", lambda *_: pytest.fail("the fact is numbered"))
    getattr(films, name)(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("report", [reports.top_people, reports.top_people_per_film])
def test_people_reports_need_no_list_keys(spark, report):
    class Films:
        fact_rows = spark.createDataFrame([("m1", "p1", 8.0), ("m2", "p1", 6.0)], "dim_movie_id string, dim_names_id string, avg_rating double").withColumn("avg_rating", F.col("avg_rating").cast("decimal(4,2)"))
        film_rows = spark.createDataFrame([("m1",), ("m2",)], "id string")

        def table(self, name):
            assert name == "dim_names"
            return spark.createDataFrame([("p1", "Ann")], "id_dim_names string, name string")

    assert [(r[0], float(r[1]), r[2]) for r in report(Films(), films_above=1).collect()] == [("Ann", 7.0, 2)]
