"""The history of doctors against one kept in a dictionary."""

from __future__ import annotations

import datetime as dt
import unicodedata

from salesmart.operators import history
from salesmart.plans import etl
from salesmart.schema import DIM_DOCTOR
from salesmart.sources.warehouse import Warehouse, copy_tables
from salesmart.star import read_table

FIRST, SECOND = dt.date(2025, 1, 1), dt.date(2025, 4, 1)


def folded(values):
    return [v if v is None else unicodedata.normalize("NFC", v.strip().upper()) for v in values]


def take(versions, rows, day):
    """``versions`` per doctor as lists of (attributes, start), and ``rows`` in stored order."""
    seen, bad = set(), 0
    for key, *values in rows:
        if key is None or any(v is not None and len(v) > 100 for v in values):
            bad += 1
        elif key not in seen:
            seen.add(key)
            known = versions.setdefault(key, [])
            if not known or folded(known[-1][0]) != folded(values):
                known.append((values, day))
    return bad


def as_rows(versions):
    return sorted(
        (key, i + 1, *values, start, known[i + 1][1] if i + 1 < len(known) else None, i + 1 == len(known))
        for key, known in versions.items() for i, (values, start) in enumerate(known)
    )


def test_history_equals_a_dictionary_over_two_loads(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    copy_tables(spark, {n: read_table(spark, odd, n) for n in ("dim_doctor", "dim_date")}, warehouse)
    versions = {r[0]: [(list(r[1:]), None)] for r in warehouse.read("dim_doctor").collect()}
    batch = [tuple(r) for r in read_table(spark, odd, "dim_doctor_batch").select(*DIM_DOCTOR.names).collect()]
    bad = take(versions, batch, FIRST)
    for _ in range(2):  # the second time nothing is new
        found = etl.doctor_history(spark, warehouse.root, f"{odd}/dim_doctor_batch.parquet")
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, as_rows(versions)))
    assert bad and warehouse.quarantined(f"{history.TABLE}_quarantine").count() == 2 * bad
    moved = [(key, name, specialty, "Elsewhere", None, volume) for key, name, specialty, _, _, volume in batch[:40]]
    spark.createDataFrame(moved, DIM_DOCTOR).coalesce(1).write.parquet(f"{tmp_path}/moved.parquet")
    take(versions, moved, SECOND)
    found = etl.doctor_history(spark, warehouse.root, f"{tmp_path}/moved.parquet", SECOND)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, as_rows(versions)))
    assert max(r.version for r in found.collect()) == 3
