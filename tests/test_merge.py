"""Merging sales by id, against a dictionary of sales."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import load, merge
from salesmart.plans import reports
from salesmart.schema import FACT_EXTRACT, FACT_SALES, FOREIGN_KEYS
from salesmart.sources.warehouse import Warehouse, copy_tables
from salesmart.star import STAR_TABLES, read_table

CENT = Decimal("0.01")


@pytest.fixture()
def warehouse(spark, sf0001, tmp_path):
    made = Warehouse(spark, str(tmp_path / "wh"))
    copy_tables(spark, {n: read_table(spark, sf0001, n) for n in STAR_TABLES}, made)
    facts = read_table(spark, sf0001, "fact_sales").repartitionByRange(8, "sale_id").sortWithinPartitions("sale_id")
    facts.write.mode("overwrite").parquet(made.path("fact_sales"))
    return made


def dims_of(warehouse):
    return {n: warehouse.read(n) for n in FOREIGN_KEYS.values()}


def stored(warehouse):
    return {r.sale_id: tuple(r) for r in warehouse.read("fact_sales").collect()}


def expected(before, batch, keys):
    """The table after a merge, and the quarantined rows, sale by sale."""
    by_id = {}
    for row in batch:
        if row["sale_id"] is not None and row["sale_id"] >= 1:
            by_id.setdefault(row["sale_id"], []).append(row)
    after, bad = dict(before), []
    for sale_id, rows in by_id.items():
        row = rows[0]
        money = {
            c: row[c] if row[c] is None else Decimal(repr(row[c])).quantize(CENT, ROUND_HALF_UP)
            for c in ("revenue", "discount_percent", "marketing_spend")
        }
        limits = {"revenue": 10**10, "discount_percent": 10**3, "marketing_spend": 10**8}
        if any(r != row for r in rows):
            reason = "conflicting_id"
        elif any(v is not None and abs(v) >= limits[c] for c, v in money.items()):
            reason = "overflow"
        elif any(row[c] is not None and row[c] not in keys[c] for c in FOREIGN_KEYS):
            reason = "orphan"
        else:
            after[sale_id] = tuple({**row, **money}[c] for c in FACT_SALES.names)
            continue
        bad += [(sale_id, reason)] * len(rows)
    return after, sorted(bad)


def test_merge_equals_a_dictionary_and_repeats_change_nothing(spark, sf0001, warehouse):
    batch = read_table(spark, sf0001, "fact_sales_batch")
    dims = dims_of(warehouse)
    keys = {c: {r[0] for r in dims[d].select(c).collect()} for c, d in FOREIGN_KEYS.items()}
    rows = [r.asDict() for r in batch.collect()]
    after, bad = expected(stored(warehouse), rows, keys)
    done = merge.merge_facts(warehouse, batch, dims)
    assert {r.sale_id: tuple(r) for r in done.rows.collect()} == stored(warehouse) == after
    assert done.rows.count() == len(after) and done.rows.schema == FACT_SALES
    assert min(done.dispositions[d] for d in ("replaced", "added", "quarantined")) > 0
    aside = sorted((r.sale_id, r.reason) for r in warehouse.quarantined("fact_quarantine").collect())
    assert aside == bad and len(bad) == done.dispositions["quarantined"]

    random.Random(1).shuffle(rows)
    again = merge.merge_facts(warehouse, spark.createDataFrame(rows, batch.schema), dims)
    assert (again.loaded, again.dispositions["replaced"], again.dispositions["added"]) == (0, 0, 0)
    assert stored(warehouse) == after
    assert warehouse.quarantined("fact_quarantine").count() == len(bad)
    assert len({r.run_id for r in warehouse._merges("fact_sales")}) == 1


def offered(spark, warehouse, changes):
    """An extract of made-up corrections: the stored sales with other revenue."""
    sales = warehouse.read("fact_sales").filter(F.col("sale_id").isin(*changes))
    return sales.withColumn("revenue", F.lit(1.005)).select(
        *[F.col(f.name).cast(f.dataType) for f in FACT_EXTRACT.fields]
    )


def test_only_files_with_a_replaced_sale_are_written_anew(spark, warehouse):
    facts = warehouse.read("fact_sales").withColumn("file", F.col("_metadata.file_path"))
    files = {r.file: r.n for r in facts.groupBy("file").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = facts.orderBy("sale_id").first()
    done = merge.merge_facts(warehouse, offered(spark, warehouse, [first.sale_id]), dims_of(warehouse))
    assert done.dispositions["replaced"] == 1
    rows = warehouse.read("fact_sales")
    assert stored(warehouse)[first.sale_id][FACT_SALES.names.index("revenue")] == Decimal("1.01")
    now = {r[0] for r in rows.select("_metadata.file_path").distinct().collect()}
    assert len(files) == 8 and set(files) - now == {first.file}
    written = spark.read.parquet(warehouse._merge_path("fact_sales", "*", "rows")).count()
    assert written == files[first.file]


def test_reports_see_a_merge_at_once_and_loads_go_on_after_it(spark, warehouse, monkeypatch):
    revenue = lambda: reports.product_performance(spark, warehouse.root).agg(F.sum("total_revenue")).first()[0]
    ids = sorted(stored(warehouse))
    before, during, publish = revenue(), [], Warehouse.replace_files

    def stopped(self, table, run_id, rows, files):
        rows.write.parquet(self._merge_path(table, run_id, "rows"))
        during.append(revenue())
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "replace_files", stopped)
    batch = offered(spark, warehouse, ids[::7])
    with pytest.raises(RuntimeError, match="stopped"):
        merge.merge_facts(warehouse, batch, dims_of(warehouse))
    assert during == [before] == [revenue()]
    monkeypatch.setattr(Warehouse, "replace_files", publish)
    merge.merge_facts(warehouse, batch, dims_of(warehouse))
    assert revenue() != before

    late = batch.limit(1).withColumn("sale_id", F.lit(ids[-1] + 5))
    merge.merge_facts(warehouse, late, dims_of(warehouse))
    assert load.current_mark(warehouse) == ids[-1] + 5
    newer = batch.limit(1).withColumn("sale_id", F.lit(ids[-1] + 6))
    assert load.load_facts_incremental(warehouse, newer.unionByName(late), dims_of(warehouse)).loaded == 1
    assert len(stored(warehouse)) == warehouse.read("fact_sales").count() == len(ids) + 2


def test_unfinished_loads_and_empty_batches(spark, warehouse):
    empty = spark.createDataFrame([], FACT_EXTRACT)
    done = merge.merge_facts(warehouse, empty, dims_of(warehouse))
    assert (done.offered, done.loaded, warehouse._merges("fact_sales")) == (0, 0, [])
    warehouse.record_intent("load", "fact_sales", 5)
    with pytest.raises(RuntimeError, match="not finished"):
        merge.merge_facts(warehouse, empty, dims_of(warehouse))
