"""Loads on small hand-built tables: insert-only dimensions, strict and
quarantine fact loads, reruns and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import load
from salesmart.schema import DIM_DOCTOR, FACT_EXTRACT, FACT_SALES, WAREHOUSE
from salesmart.sources.warehouse import Warehouse, copy_tables
from salesmart.star import read_table


def doctor(key, name="Dr A", specialty="Oncology"):
    return (key, name, specialty, "Hospital 1", "City 1", "High")


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def small_star(spark, warehouse):
    dims = {
        "dim_date": spark.createDataFrame(
            [(1, dt.date(2024, 1, 1), 1, 1, 1, 2024, 0, "January", False)], WAREHOUSE["dim_date"]
        ),
        "dim_sales_rep": spark.createDataFrame(
            [(1, "Rep 1", "North", "Team A", dt.date(2020, 1, 1), 3, "Top")], WAREHOUSE["dim_sales_rep"]
        ),
        "dim_doctor": spark.createDataFrame([doctor(1)], DIM_DOCTOR),
        "dim_product": spark.createDataFrame(
            [(1, "Drug", "Oncology", Decimal("10.00"), dt.date(2020, 1, 1), "Active")],
            WAREHOUSE["dim_product"],
        ),
        "dim_territory": spark.createDataFrame(
            [(1, "T1", "North", "NY", 1000, "High")], WAREHOUSE["dim_territory"]
        ),
        "fact_sales": spark.createDataFrame(
            [fact(i) for i in (1, 2, 5)], FACT_SALES
        ),
    }
    copy_tables(spark, dims, warehouse)
    return dims


def fact(sale_id, rep=1, quantity=1):
    return (sale_id, 1, rep, 1, 1, 1, quantity, Decimal("10.00"), Decimal("0.00"), Decimal("1.00"))


def offered_fact(sale_id, rep=1, quantity=1, revenue=10.0, discount=0.0):
    return (sale_id, 1, rep, 1, 1, 1, quantity, discount, 1.0, revenue)


def test_dimension_insert_only_first_row_wins(spark, warehouse):
    copy_tables(spark, {"dim_doctor": spark.createDataFrame([doctor(1)], DIM_DOCTOR)}, warehouse)
    batch = spark.createDataFrame(
        [doctor(1, "Dr Changed"), doctor(2, "Dr First"), doctor(2, "Dr Second")], DIM_DOCTOR
    )
    result = load.load_dimension(warehouse, "dim_doctor", batch)
    assert result.status == "loaded" and result.offered == 3 and result.loaded == 1
    stored = {r.doctor_key: r.doctor_name for r in warehouse.read("dim_doctor").collect()}
    assert stored == {1: "Dr A", 2: "Dr First"}
    again = load.load_dimension(warehouse, "dim_doctor", batch)
    assert again.loaded == 0 and warehouse.read("dim_doctor").count() == 2


def test_dimension_load_rejects_null_key_and_long_string(spark, warehouse):
    copy_tables(spark, {"dim_doctor": spark.createDataFrame([doctor(1)], DIM_DOCTOR)}, warehouse)
    for bad in ([doctor(None)], [doctor(3, "x" * 101)]):
        result = load.load_dimension(
            warehouse, "dim_doctor", spark.createDataFrame([doctor(2)] + bad, DIM_DOCTOR)
        )
        assert result.status == "failed" and result.rows.count() == 0
    assert warehouse.read("dim_doctor").count() == 1


def test_doctor_quarantine_dispositions(spark, warehouse):
    copy_tables(spark, {"dim_doctor": spark.createDataFrame([doctor(1)], DIM_DOCTOR)}, warehouse)
    batch = spark.createDataFrame(
        [
            doctor(3, "x" * 101),  # over-long, so the next row of key 3 is its first valid one
            doctor(None),
            doctor(1, "DR A"),
            doctor(3, "Dr Three"),
            doctor(3, "Dr Three again"),
        ],
        DIM_DOCTOR,
    )
    rows = load.load_dimension_batch(warehouse, batch, "l1").rows.collect()
    assert [(r.doctor_key, r.disposition, r.reason) for r in rows] == [
        (3, "quarantined", "too_long"),
        (None, "quarantined", "null_key"),
        (1, "skipped", None),
        (3, "loaded", None),
        (3, "duplicate", None),
    ]
    stored = {r.doctor_key: r.doctor_name for r in warehouse.read("dim_doctor").collect()}
    assert stored == {1: "Dr A", 3: "Dr Three"}
    quarantine = warehouse.spark.read.parquet(warehouse.path("dim_doctor_quarantine"))
    assert quarantine.count() == 2
    rerun = load.load_dimension_batch(warehouse, batch, "l2")
    assert rerun.loaded == 0


def test_incremental_fact_load_above_mark_only(spark, warehouse):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame(
        [offered_fact(3), offered_fact(5, quantity=9), offered_fact(6), offered_fact(None)], FACT_EXTRACT
    )
    result = load.load_facts_incremental(warehouse, batch, dims)
    assert result.status == "loaded" and result.loaded == 1 and result.skipped == 3
    ids = sorted(r.sale_id for r in warehouse.read("fact_sales").collect())
    assert ids == [1, 2, 5, 6]
    assert load.load_facts_incremental(warehouse, batch, dims).loaded == 0


@pytest.mark.parametrize(
    "bad",
    [
        [offered_fact(7), offered_fact(7)],
        [offered_fact(7, rep=99)],
        [offered_fact(7, discount=1000.0)],
        [offered_fact(7, revenue=3e10)],
    ],
)
def test_incremental_fact_load_fails_whole_batch(spark, warehouse, bad):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame([offered_fact(6)] + bad, FACT_EXTRACT)
    result = load.load_facts_incremental(warehouse, batch, dims)
    assert result.status == "failed" and result.problems
    assert warehouse.read("fact_sales").count() == 3


def test_fact_quarantine_dispositions(spark, warehouse):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame(
        [
            offered_fact(4),  # at or below the mark 5
            offered_fact(6),
            offered_fact(6),  # exact repeat of the row above
            offered_fact(7, quantity=1),
            offered_fact(7, quantity=2),  # same id, other values
            offered_fact(8, discount=1000.0),
            offered_fact(9, rep=99),
            offered_fact(None),
        ],
        FACT_EXTRACT,
    )
    rows = load.load_fact_batch(warehouse, batch, dims, "q1").rows.collect()
    assert [(r.sale_id, r.disposition, r.reason) for r in rows] == [
        (4, "skipped", None),
        (6, "loaded", None),
        (6, "duplicate", None),
        (7, "quarantined", "conflicting_id"),
        (7, "quarantined", "conflicting_id"),
        (8, "quarantined", "overflow"),
        (9, "quarantined", "orphan"),
        (None, "skipped", None),
    ]
    ids = sorted(r.sale_id for r in warehouse.read("fact_sales").collect())
    assert ids == [1, 2, 5, 6]
    rerun = load.load_fact_batch(warehouse, batch, dims, "q2")
    assert rerun.loaded == 0 and warehouse.read("fact_sales").count() == 4


def test_fact_load_restart_appends_only_missing_rows(spark, tmp_path):
    batch_rows = [offered_fact(i) for i in range(6, 16)]
    expected = None
    for written in (set(), {15}, {10, 11, 12, 13, 14, 15}, set(range(6, 16))):
        warehouse = Warehouse(spark, str(tmp_path / f"wh{len(written)}"))
        dims = small_star(spark, warehouse)
        batch = spark.createDataFrame(batch_rows, FACT_EXTRACT)
        # a stopped run recorded its mark and wrote some of its rows
        warehouse.record_intent("load", "fact_sales", 5)
        if written:
            partial = load.to_warehouse_types(batch.filter(F.col("sale_id").isin(*written)), "fact_sales")
            warehouse.append("fact_sales", partial)
        load.load_fact_batch(warehouse, batch, dims, "load")
        load.load_fact_batch(warehouse, batch, dims, "load")
        final = sorted(tuple(r) for r in warehouse.read("fact_sales").collect())
        assert len(final) == len({r[0] for r in final}) == 13
        expected = expected or final
        assert final == expected


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([offered_fact(1, revenue=0.125), offered_fact(2, revenue=-0.125)], FACT_EXTRACT)
    got = {r.sale_id: r.revenue for r in load.to_warehouse_types(df, "fact_sales").collect()}
    assert got == {1: Decimal("0.13"), 2: Decimal("-0.13")}


def test_load_audit_reports_offered_loaded_and_skipped(spark, warehouse):
    dims = small_star(spark, warehouse)
    good = load.load_facts_incremental(
        warehouse, spark.createDataFrame([offered_fact(4), offered_fact(6)], FACT_EXTRACT), dims
    )
    bad = load.load_facts_incremental(
        warehouse, spark.createDataFrame([offered_fact(7, rep=99)], FACT_EXTRACT), dims
    )
    rows = {r.status: r for r in load.load_audit(spark, [good, bad]).collect()}
    assert (rows["loaded"].rows_offered, rows["loaded"].rows_loaded, rows["loaded"].rows_skipped) == (2, 1, 1)
    assert rows["failed"].problems == {"orphan": 1} and rows["failed"].rows_loaded == 0


def test_star_tables_declared_idempotently(spark, tmp_path):
    from salesmart.sources import catalog

    location = str(tmp_path / "catalog")
    catalog.create_star(spark, "salesmart_test", location)
    catalog.create_star(spark, "salesmart_test", location)
    names = {r.tableName for r in spark.sql("SHOW TABLES IN salesmart_test").collect() if not r.isTemporary}
    assert names == set(WAREHOUSE)
    for name, schema in WAREHOUSE.items():
        assert spark.table(f"salesmart_test.{name}").schema.simpleString() == schema.simpleString()
    spark.sql(
        "INSERT INTO salesmart_test.dim_territory VALUES (1, 'T1', 'North', 'NY', 1000, 'High')"
    )
    catalog.create_star(spark, "salesmart_test", location)
    assert spark.table("salesmart_test.dim_territory").count() == 1


def test_mark_after_committed_load_matches_full_scan(spark, warehouse):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame([offered_fact(6), offered_fact(9)], FACT_EXTRACT)
    load.load_fact_batch(warehouse, batch, dims, "first")
    assert warehouse.committed_mark("fact_sales") == 9
    assert load.current_mark(warehouse) == 9
    # rows appended without a load are still found above the recorded mark
    extra = spark.createDataFrame([fact(12)], FACT_SALES)
    warehouse.append("fact_sales", extra)
    assert load.current_mark(warehouse) == 12
    scan = warehouse.read("fact_sales").filter(F.col("sale_id") > F.lit(9))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(sale_id,9)" in plan


def test_full_etl_loads_every_table_once(spark, tmp_path):
    from salesmart.plans import etl

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    small_star(spark, warehouse)
    extracts_dir = tmp_path / "extracts"
    offered = {
        "dim_date": spark.createDataFrame(
            [(2, dt.date(2024, 1, 2), 2, 1, 1, 2024, 1, "January", False)], WAREHOUSE["dim_date"]
        ),
        "dim_sales_rep": spark.createDataFrame(
            [(2, "Rep 2", "South", "Team B", dt.date(2021, 1, 1), 2, "Low")], WAREHOUSE["dim_sales_rep"]
        ),
        "dim_doctor": spark.createDataFrame([doctor(2), doctor(2, "Dr Later")], DIM_DOCTOR),
        "dim_product": spark.createDataFrame(
            [(2, "Drug B", "Diabetes", Decimal("5.00"), dt.date(2021, 1, 1), "Active")],
            WAREHOUSE["dim_product"],
        ),
        "dim_territory": spark.createDataFrame(
            [(2, "T2", "South", "TX", 2000, "Low")], WAREHOUSE["dim_territory"]
        ),
        "fact_sales": spark.createDataFrame(
            [(6, 2, 2, 2, 2, 2, 3, 0.0, 1.0, 15.0), (7, 1, 1, 1, 1, 1, 1, 0.0, 1.0, 10.0)],
            FACT_EXTRACT,
        ),
    }
    paths = {}
    for name, df in offered.items():
        path = str(extracts_dir / f"{name}.parquet")
        df.coalesce(1).write.parquet(path)
        paths[name] = path
    first = {r.table_name: r for r in etl.etl_full_run(spark, warehouse.root, paths).collect()}
    assert all(r.status == "loaded" for r in first.values()), first
    assert first["dim_doctor"].rows_read == 2 and first["dim_doctor"].rows_loaded == 1
    assert first["fact_sales"].rows_loaded == 2
    assert warehouse.read("fact_sales").count() == 5
    second = etl.etl_full_run(spark, warehouse.root, paths).collect()
    assert all(r.status == "loaded" and r.rows_loaded == 0 for r in second), second


def test_stopped_strict_load_resumes_exactly_once(spark, warehouse):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame([offered_fact(i) for i in range(6, 12)], FACT_EXTRACT)
    # a stopped run recorded its mark and appended two of its six rows
    warehouse.record_intent("strict", "fact_sales", 5)
    warehouse.append(
        "fact_sales", load.to_warehouse_types(batch.filter(F.col("sale_id").isin(9, 11)), "fact_sales")
    )
    resumed = load.load_facts_incremental(warehouse, batch, dims, load_id="strict")
    assert resumed.status == "loaded"
    ids = sorted(r.sale_id for r in warehouse.read("fact_sales").collect())
    assert ids == [1, 2, 5, 6, 7, 8, 9, 10, 11]
    again = load.load_facts_incremental(warehouse, batch, dims, load_id="strict")
    assert again.loaded == 0 and warehouse.read("fact_sales").count() == 9


def test_failed_strict_load_leaves_no_mark_behind(spark, warehouse):
    dims = small_star(spark, warehouse)
    bad = spark.createDataFrame([offered_fact(7), offered_fact(8, rep=99)], FACT_EXTRACT)
    assert load.load_facts_incremental(warehouse, bad, dims, load_id="x").status == "failed"
    other = spark.createDataFrame([offered_fact(10)], FACT_EXTRACT)
    assert load.load_facts_incremental(warehouse, other, dims, load_id="y").loaded == 1
    mended = spark.createDataFrame([offered_fact(7), offered_fact(11)], FACT_EXTRACT)
    retry = load.load_facts_incremental(warehouse, mended, dims, load_id="x")
    assert (retry.loaded, retry.skipped) == (1, 1)
    assert sorted(r.sale_id for r in warehouse.read("fact_sales").collect()) == [1, 2, 5, 10, 11]


def test_quarantine_of_finished_runs_is_kept(spark, warehouse):
    dims = small_star(spark, warehouse)

    def batch(*rows):
        return spark.createDataFrame(list(rows), FACT_EXTRACT)

    def ids():
        return sorted(r.sale_id for r in warehouse.quarantined("fact_quarantine").collect())

    first = batch(offered_fact(6, rep=99), offered_fact(7))
    load.load_fact_batch(warehouse, first, dims, "same path")
    assert ids() == [6]
    load.load_fact_batch(warehouse, first, dims, "same path")
    assert ids() == [6]
    load.load_fact_batch(warehouse, batch(offered_fact(8, rep=99)), dims, "same path")
    assert ids() == [6, 8]


def test_facts_and_quarantine_appear_together(spark, warehouse, monkeypatch):
    dims = small_star(spark, warehouse)
    batch = spark.createDataFrame([offered_fact(6), offered_fact(7, rep=99)], FACT_EXTRACT)
    load.load_fact_batch(warehouse, spark.createDataFrame([offered_fact(5)], FACT_EXTRACT), dims, "before")

    def seen():
        facts = sorted(r.sale_id for r in read_table(spark, warehouse.root, "fact_sales").collect())
        return facts, [r.sale_id for r in warehouse.quarantined("fact_quarantine").collect()]

    during, commit = [], Warehouse.record_commit

    def watched(self, *args):
        during.append(seen())
        commit(self, *args)

    monkeypatch.setattr(Warehouse, "record_commit", watched)
    load.load_fact_batch(warehouse, batch, dims, "batch")
    assert during == [([1, 2, 5], [])]
    assert seen() == ([1, 2, 5, 6], [7])


def test_required_date_must_be_present(spark, warehouse):
    offered = spark.createDataFrame([(2, None, 2, 1, 1, 2024, 1, "January", False)], WAREHOUSE["dim_date"])
    result = load.load_dimension(warehouse, "dim_date", offered)
    assert result.status == "failed" and result.problems == {"null_date": 1}


def test_first_row_wins_across_csv_files(spark, warehouse, tmp_path):
    from salesmart.plans import etl

    folder = tmp_path / "doctors.csv"
    folder.mkdir()
    header = ",".join(DIM_DOCTOR.names)
    (folder / "a.csv").write_text(f"{header}\n2,Dr First,Oncology,H,C,High\n")
    more = "".join(f"{key},Dr {key},Oncology,H,C,High\n" for key in range(100, 400))
    (folder / "b.csv").write_text(f"{header}\n2,Dr Second,Oncology,H,C,High\n{more}")
    etl.load_dimension(spark, warehouse.root, "dim_doctor", str(folder))
    stored = warehouse.read("dim_doctor").filter("doctor_key = 2").collect()
    assert [r.doctor_name for r in stored] == ["Dr First"]


@pytest.mark.parametrize("text", ["doctor_key\n1\n", "{header}\nNA,Dr A,Oncology,H,C,High\n", None])
def test_full_etl_reports_an_unreadable_extract(spark, warehouse, tmp_path, text):
    from salesmart.plans import etl

    small_star(spark, warehouse)
    paths = {name: warehouse.path(name) for name in etl.LOAD_ORDER}
    paths["dim_doctor"] = str(tmp_path / "doctors.csv")
    if text:
        (tmp_path / "doctors.csv").write_text(text.format(header=",".join(DIM_DOCTOR.names)))
    rows = {r.table_name: r for r in etl.etl_full_run(spark, warehouse.root, paths).collect()}
    assert [rows[t].status for t in etl.LOAD_ORDER] == ["loaded", "loaded", "failed"] + ["not_run"] * 3
    assert (rows["dim_doctor"].rows_read, rows["dim_doctor"].rows_loaded) == (1 if text else None, 0)


def test_mark_follows_a_restored_table(spark, warehouse):
    dims = small_star(spark, warehouse)
    load.load_fact_batch(warehouse, spark.createDataFrame([offered_fact(9)], FACT_EXTRACT), dims, "a")
    copy_tables(spark, {"fact_sales": dims["fact_sales"]}, warehouse)  # its largest id is 5 again
    batch = spark.createDataFrame([offered_fact(7), offered_fact(9)], FACT_EXTRACT)
    assert load.current_mark(warehouse) == 5
    assert load.load_facts_incremental(warehouse, batch, dims).loaded == 2


def test_load_audit_accounts_for_every_offered_row(spark, odd, tmp_path):
    from salesmart.plans import etl
    from salesmart.schema import STAR_TABLES

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    copy_tables(spark, {n: read_table(spark, odd, n) for n in STAR_TABLES}, warehouse)
    before = {n: warehouse.read(n).count() for n in STAR_TABLES}
    paths = {n: f"{odd}/{n}.parquet" for n in STAR_TABLES}
    paths |= {"fact_sales": f"{odd}/fact_sales_batch.parquet", "dim_doctor": f"{odd}/dim_doctor_batch.parquet"}
    undated = read_table(spark, odd, "dim_date").limit(2).withColumn("date", F.lit(None).cast("date"))
    undated.withColumn("date_key", F.col("date_key") + 5000).write.parquet(f"{tmp_path}/dates.parquet")
    paths["dim_date"] = f"{tmp_path}/dates.parquet"
    first = {r.table_name: r for r in etl.load_audit(spark, warehouse.root, paths).collect()}
    assert list(first) == list(etl.LOAD_ORDER)
    for name, r in first.items():
        assert r.rows_read == spark.read.parquet(paths[name]).count()
        assert r.rows_read == r.rows_loaded + r.rows_skipped + r.rows_duplicate + r.rows_quarantined
        assert r.rows_after == before[name] + r.rows_loaded == warehouse.read(name).count()
    assert first["dim_date"].rows_quarantined == 2 and first["dim_doctor"].rows_loaded > 0
    aside = warehouse.quarantined("dim_date_quarantine")
    assert {r.reason for r in aside.collect()} == {"null_date"}
    assert {r.rows_loaded for r in etl.load_audit(spark, warehouse.root, paths).collect()} == {0}
