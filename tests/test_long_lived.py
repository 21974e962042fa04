"""What a long-lived session and real tables bring: replaced files, folders of
parts, free text in CSV and names that differ only in case."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.ml import features
from salesmart.operators import dashboards, views
from salesmart.plans import reports, streams
from salesmart.sources import csv
from salesmart.star import Star

FACTS = "sale_id long, rep_key long, doctor_key long, revenue decimal(12,2), quantity_sold int, marketing_spend decimal(10,2)"
REPS = "rep_key long, rep_name string, region string, team string, performance_tier string, experience_years int"


def test_rep_performance_by_hand(spark):
    rows = [(1, 1, 5, 100, 1, 10), (2, 1, 5, 300, 2, 10), (3, 2, 6, 200, 1, 0), (4, 3, 6, 40, 1, 4), (5, None, 1, 9, 1, 1), (6, 9, 1, 9, 1, 1)]
    facts = spark.createDataFrame([(*r[:3], None, r[4], None) for r in rows], FACTS).drop("revenue", "marketing_spend")
    money = spark.createDataFrame([(r[0], r[3], r[5]) for r in rows], "sale_id long, a long, b long")
    facts = facts.join(money, "sale_id").select(
        "*", F.col("a").cast("decimal(12,2)").alias("revenue"), F.col("b").cast("decimal(10,2)").alias("marketing_spend")
    )
    reps = spark.createDataFrame([(i, f"R{i}", "East", "Team A", "Top", 3) for i in (1, 2, 3, 4)], REPS)
    got = {
        r.rep_key: (r.total_transactions, r.unique_doctors_covered, float(r.total_revenue), r.avg_transaction_value,
                    r.marketing_roi, r.revenue_rank, r.roi_rank, r.performance_category)
        for r in views.rep_performance(facts, reps).collect()
    }
    # percentiles of 40, 200 and 400 are 120 and 300
    assert got == {
        1: (2, 1, 400.0, 200.0, 20.0, 1, 2, "Top Performer"),
        2: (1, 1, 200.0, 200.0, None, 2, 1, "Average Performer"),
        3: (1, 1, 40.0, 40.0, 10.0, 3, 3, "Underperformer"),
    }


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for table in ("fact_sales", "dim_sales_rep"):
        source = spark.read.parquet(f"{sf0001}/{table}.parquet")
        source.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got = streams.streaming_rep_totals(spark, str(tmp_path))
    star = Star.read(spark, sf0001)
    batch = views.rep_performance(star.fact_sales, star.dim_sales_rep).select(*got.columns)
    assert got.count() > 0 and got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_reports_see_a_replaced_file(spark, sf0001, tmp_path):
    folder = tmp_path / "star"
    folder.mkdir()
    for table in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, table), folder / table)
    total = lambda: reports.rep_performance(spark, str(folder)).agg(F.sum("total_transactions")).first()[0]
    before = total()
    facts = pq.read_table(f"{sf0001}/fact_sales.parquet")
    os.remove(folder / "fact_sales.parquet")
    pq.write_table(facts.slice(0, len(facts) // 2), folder / "fact_sales.parquet")
    assert 0 < total() < before


def test_csv_keeps_free_text(spark, tmp_path):
    # made-up strings that an unquoted or trimmed file would alter
    values = ["  a ", 'say "hi"', "two\nlines", "a,b", "back\\slash", None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, note string")
    csv.write_csv(table, f"{tmp_path}/notes")
    back = csv.read_csv(spark, f"{tmp_path}/notes", table.schema).orderBy("id")
    assert [r["note"] for r in back.collect()] == values


def test_counting_a_bad_csv_fails(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id,n\n1,x\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])
    with pytest.raises(Exception, match="unparsable n"):
        csv.read_csv(spark, f"{tmp_path}/bad.csv", schema).count()


def test_names_that_differ_only_in_case(spark):
    rows = [("T1", "West", 5), ("T1", "west", 7), ("T2", "West", None)]
    table = spark.createDataFrame(rows, "territory_name string, region string, total_revenue int")
    matrix = dashboards.territory_region_matrix(table)
    assert matrix.columns == ["territory_name", "West", "west"]
    assert {tuple(map(str, r)) for r in matrix.collect()} == {("T1", "5.00", "7.00"), ("T2", "0.00", "0.00")}

    model = spark.createDataFrame([(1.0, "A"), (2.0, "a")], "total_revenue double, category string")
    encoded = features.one_hot(model, features.Vocabulary({"category": ["A", "a"]}))
    vectors = features.assemble(encoded, ["category_A", "category_a"]).orderBy("label").collect()
    assert [r["features"].toArray().tolist() for r in vectors] == [[1.0, 0.0], [0.0, 1.0]]
