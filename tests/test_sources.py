"""CSV, JDBC, Parquet layout and SQL catalog round trips."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from salesmart.schema import FACT_EXTRACT, FACT_SALES
from salesmart.sources import csv, layout
from salesmart.star import read_table

HEADER_REVENUE_LAST = (
    "sale_id,date_key,rep_key,doctor_key,product_key,territory_key,"
    "quantity_sold,discount_percent,marketing_spend,revenue"
)


def write_text(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    header = "revenue,sale_id,date_key,rep_key,doctor_key,product_key,territory_key,quantity_sold,discount_percent,marketing_spend"
    path = write_text(tmp_path / "x.csv", [header, "12.5,7,1,2,3,4,5,6,1.5,100", ",8,,,,,,,,"])
    rows = csv.read_csv(spark, path, FACT_EXTRACT).orderBy("sale_id").collect()
    assert rows[0].sale_id == 7 and rows[0].revenue == 12.5 and rows[0].discount_percent == 1.5
    assert rows[1].sale_id == 8 and rows[1].revenue is None and rows[1].quantity_sold is None


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER_REVENUE_LAST, "1,1,1,1,1,1,NA,0,0,0"],
        [HEADER_REVENUE_LAST, "1,1,1,1,1,1,1,0,0,abc"],
        [HEADER_REVENUE_LAST.replace("revenue", "amount"), "1,1,1,1,1,1,1,0,0,0"],
        [HEADER_REVENUE_LAST.rsplit(",", 1)[0], "1,1,1,1,1,1,1,0,0"],
    ],
)
def test_csv_fails_on_bad_field_or_header(spark, tmp_path, lines):
    path = write_text(tmp_path / "bad.csv", lines)
    with pytest.raises(Exception):
        csv.read_csv(spark, path, FACT_EXTRACT).collect()


def test_batch_csv_round_trip_with_revenue_last(spark, tmp_path, odd):
    batch = read_table(spark, odd, "fact_sales_batch")
    assert batch.columns[-1] == "revenue"
    path = str(tmp_path / "batch.csv")
    csv.write_csv(batch, path)
    back = csv.read_csv(spark, path, FACT_EXTRACT)
    assert back.count() == batch.count()
    assert back.exceptAll(batch).count() == 0 and batch.exceptAll(back).count() == 0


def test_fact_layout_filters_match(spark, odd, tmp_path):
    fact = read_table(spark, odd, "fact_sales")
    out = str(tmp_path / "laid")
    layout.write_fact_layout(fact, out)
    laid = layout.read_fact_layout(spark, out, FACT_SALES.names)
    assert laid.exceptAll(fact).count() == 0 and fact.exceptAll(laid).count() == 0
    for cond in (
        F.col("rep_key") == 3,
        F.col("territory_key") == 10,
        F.col("product_key") == 17,
        F.col("date_key").between(100, 160),
        F.col("rep_key").isNull(),
    ):
        assert laid.filter(cond).exceptAll(fact.filter(cond)).count() == 0
        assert fact.filter(cond).count() == laid.filter(cond).count()


def row_groups(path):
    """The least and greatest value of every column in each row group."""
    for part in path.glob("*.parquet"):
        meta = pq.ParquetFile(part).metadata
        for group in map(meta.row_group, range(meta.num_row_groups)):
            columns = map(group.column, range(group.num_columns))
            yield {c.path_in_schema: (c.statistics.min, c.statistics.max) for c in columns if c.statistics.has_min_max}


def test_fact_layout_rules_out_most_row_groups_for_every_key(spark, sf001, tmp_path):
    fact = read_table(spark, sf001, "fact_sales")
    layout.write_fact_layout(fact, str(tmp_path / "laid"), partitions=256)
    groups = list(row_groups(tmp_path / "laid"))
    assert len(groups) > 200
    for key in layout.KEYS:
        values = [r[0] for r in fact.select(key).filter(F.col(key).isNotNull()).sample(0.01, 1).collect()]
        read = sum(key in g and g[key][0] <= v <= g[key][1] for g in groups for v in values)
        # sorted by one key, all others would read every group; a grid of four keys can reach a quarter
        assert read / len(groups) / len(values) < 0.5, key


def test_numeric_csv_is_split_over_tasks(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("a,b\n" + "".join(f"{i},{i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        found = csv.read_csv(spark, str(path), T.StructType().add("b", "long").add("a", "long"))
        assert found.rdd.getNumPartitions() > 1
        assert found.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
