"""Streaming jobs equal their batch counterparts, whatever the micro-batch
boundaries and arrival order, and survive a restart from the checkpoint."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.operators import load, quality, views
from salesmart.plans import streams
from salesmart.schema import DIM_DOCTOR, FACT_EXTRACT, FOREIGN_KEYS, STAR_TABLES
from salesmart.sources.warehouse import Warehouse, copy_tables
from salesmart.star import Star, read_table
from salesmart.streaming import ingest

DIMS = ("dim_date", "dim_sales_rep", "dim_doctor", "dim_product", "dim_territory")


def split_into_parts(source_dir, name, out_dir, parts, reverse=False):
    """Copy the dimensions and cut table ``name`` into ``parts`` files
    written one after another, so each becomes its own micro-batch."""
    os.makedirs(out_dir, exist_ok=True)
    for dim in DIMS:
        shutil.copy(os.path.join(source_dir, f"{dim}.parquet"), out_dir)
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    paths = []
    for rank, i in enumerate(order):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_000_000 + rank, 1_000_000 + rank))
        paths.append(path)
    return paths


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("reverse", [False, True])
def test_streamed_aggregates_equal_batch_reports(spark, odd, tmp_path, reverse):
    src = str(tmp_path / "src")
    split_into_parts(odd, "fact_sales", src, 4, reverse)
    star = Star.read(spark, odd)
    reps = streams.streaming_rep_totals(spark, src, str(tmp_path / "w1"), files_per_trigger=1)
    batch = views.rep_performance(star.fact_sales, star.dim_sales_rep).select(*reps.columns)
    assert sorted_rows(reps) == sorted_rows(batch)
    quarterly = streams.streaming_quarterly_region_revenue(spark, src, str(tmp_path / "w2"), files_per_trigger=1)
    batch = views.quarterly_trends(star.fact_sales, star.dim_date, star.dim_territory).select(*quarterly.columns)
    assert sorted_rows(quarterly) == sorted_rows(batch)
    doctors = streams.streaming_doctor_last_activity(spark, src, str(tmp_path / "w3"), files_per_trigger=1)
    expected = (
        star.fact_sales.filter(F.col("doctor_key").isNotNull())
        .join(star.dim_date.select("date_key", "date"), "date_key", "left")
        .groupBy("doctor_key")
        .agg(F.count("sale_id").alias("prescription_count"), F.max("date").alias("last_prescription_date"))
    )
    assert sorted_rows(doctors) == sorted_rows(expected)


def test_streamed_quality_equals_batch_summary(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    split_into_parts(odd, "fact_sales_batch", src, 3)
    got = streams.streaming_batch_quality(spark, src, str(tmp_path / "w"), files_per_trigger=1)
    tables = {n: read_table(spark, odd, n) for n in DIMS + ("fact_sales_batch",)}
    summary = quality.integrity_summary({"fact_sales_batch": tables["fact_sales_batch"], **{d: tables[d] for d in DIMS}})
    expected = summary.filter(F.col("table_name") == "fact_sales_batch").drop("table_name")
    assert sorted_rows(got) == sorted_rows(expected)


def test_streamed_aggregate_resumes_from_checkpoint(spark, odd, tmp_path):
    src, staged = str(tmp_path / "src"), str(tmp_path / "staged")
    paths = split_into_parts(odd, "fact_sales", staged, 4)
    split_into_parts(odd, "fact_sales", src, 1)
    os.remove(os.path.join(src, "fact_sales-000.parquet"))
    for p in paths[:2]:
        shutil.copy(p, src)
    work = str(tmp_path / "work")
    first = streams.streaming_rep_totals(spark, src, work, files_per_trigger=1)
    assert first.count() > 0
    for p in paths[2:]:
        shutil.copy(p, src)
        os.utime(os.path.join(src, os.path.basename(p)), None)
    final = streams.streaming_rep_totals(spark, src, work, files_per_trigger=1)
    star = Star.read(spark, odd)
    batch = views.rep_performance(star.fact_sales, star.dim_sales_rep).select(*final.columns)
    assert sorted_rows(final) == sorted_rows(batch)


def fresh(spark, folder, root):
    warehouse = Warehouse(spark, root)
    copy_tables(spark, {n: read_table(spark, folder, n) for n in STAR_TABLES}, warehouse)
    return warehouse


def test_streamed_fact_ingest_matches_batch_load_and_restarts(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    paths = split_into_parts(odd, "fact_sales_batch", src, 4)
    # a batch load of the whole extract, for comparison
    batch_loaded = fresh(spark, odd, str(tmp_path / "batch"))
    mark = quality.high_water_mark(batch_loaded.read("fact_sales")).first()["mark"]
    dims = {n: batch_loaded.read(n) for n in set(FOREIGN_KEYS.values())}
    whole = read_table(spark, odd, "fact_sales_batch")
    batch_result = load.load_fact_batch(batch_loaded, whole, dims, "b").rows
    conflicting = {r.sale_id for r in batch_result.filter(F.col("reason") == "conflicting_id").collect()}
    expected = {tuple(r) for r in batch_loaded.read("fact_sales").filter(~F.col("sale_id").isin(*conflicting or {-1})).collect()}

    warehouse = fresh(spark, odd, str(tmp_path / "stream"))
    dims = {n: warehouse.read(n) for n in set(FOREIGN_KEYS.values())}
    checkpoint = str(tmp_path / "ckpt")
    for p in paths[2:]:
        os.rename(p, p + ".later")
    stream = load.with_stored_order(streams.extract_stream(spark, src, "fact_sales_batch", FACT_EXTRACT, 1).drop(load.ORDER))
    ingest.ingest_facts(spark, stream, warehouse, dims, "s", checkpoint)
    for p in paths[2:]:
        os.rename(p + ".later", p)
        os.utime(p, None)
    stream = streams.extract_stream(spark, src, "fact_sales_batch", FACT_EXTRACT, 1)
    ingest.ingest_facts(spark, stream, warehouse, dims, "s", checkpoint)
    got = ingest.ingested_facts(warehouse, "s")
    ids = [r.sale_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    batch_ids = {r.sale_id for r in batch_loaded.read("fact_sales").filter(F.col("sale_id") > mark).collect()}
    # the stream keeps one version of a conflicting id where the batch load keeps none
    assert set(ids) - conflicting == batch_ids
    got_rows = {tuple(r) for r in got.collect() if r.sale_id not in conflicting}
    assert got_rows == {r for r in expected if r[0] > mark}


def test_streamed_doctor_ingest_matches_batch_load(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    split_into_parts(odd, "dim_doctor_batch", src, 3)
    batch_loaded = fresh(spark, odd, str(tmp_path / "batch"))
    loaded = load.load_dimension_batch(batch_loaded, read_table(spark, odd, "dim_doctor_batch"), "b").rows
    expected = sorted_rows(loaded.filter(F.col("disposition") == "loaded").select(*DIM_DOCTOR.names))
    warehouse = fresh(spark, odd, str(tmp_path / "stream"))
    stream = streams.extract_stream(spark, src, "dim_doctor_batch", DIM_DOCTOR, 1)
    ingest.ingest_doctors(spark, stream, warehouse, "s", str(tmp_path / "ckpt"))
    assert sorted_rows(ingest.ingested_rows(warehouse, "s")) == expected


def test_compacted_changelog_gives_the_same_state(spark, odd, tmp_path):
    from salesmart.schema import FACT_SALES
    from salesmart.streaming import aggregates
    from salesmart.streaming.changelog import latest_snapshot, table_stream

    src = str(tmp_path / "src")
    split_into_parts(odd, "fact_sales", src, 5)
    star = Star.read(spark, odd)
    facts = table_stream(spark, src, "fact_sales", FACT_SALES, 1)
    out = str(tmp_path / "state")
    got = aggregates.rep_totals(spark, facts, star.dim_sales_rep, out, str(tmp_path / "ck"), compact_every=2)
    assert latest_snapshot(spark, out) == 4
    batch = views.rep_performance(star.fact_sales, star.dim_sales_rep).select(*got.columns)
    assert sorted_rows(got) == sorted_rows(batch)
