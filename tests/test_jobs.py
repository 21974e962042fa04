"""Each command does its whole job: tables written, reports printed, failures told."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import etl
from salesmart.sources.csv import write_csv
from salesmart.star import read_table


def test_load_jobs_read_csv_and_parquet_and_report_failures(spark, sf0001, tmp_path, capsys):
    extracts, warehouse = tmp_path / "extracts", str(tmp_path / "warehouse")
    for table in etl.LOAD_ORDER:
        rows = read_table(spark, sf0001, table)
        if table == "dim_territory":
            rows = rows.filter("length(state) <= 5")
        if table == "dim_doctor":
            write_csv(rows.filter("length(doctor_name) <= 100 AND length(hospital) <= 100"), f"{extracts}/{table}.csv")
        else:
            rows.write.parquet(f"{extracts}/{table}.parquet")
    assert jobs.main(["etl", warehouse, str(extracts)]) == 1  # some sales name a rep without a row
    assert jobs.main(["audited-etl", warehouse, str(extracts)]) == 0
    assert jobs.main(["merge-corrections", warehouse, str(extracts)]) == 0
    printed = capsys.readouterr().out
    assert "|fact_sales   |failed|" in printed and "rows_quarantined" in printed
