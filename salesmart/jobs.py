"""Run one job from the command line or with spark-submit.

    python -m salesmart.jobs insights /data/star /reports/insights
    spark-submit --master yarn salesmart/jobs.py etl /data/warehouse /data/extracts

Every job takes two folders. The load jobs fill the first, a warehouse, from
the extracts in the second, ``<table>.csv`` or ``<table>.parquet``. All others
read the star in the first and write their tables below the second.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import dashboards, etl, forecasting
from salesmart.session import build_session, path_exists


def extract_path(spark: SparkSession, folder: str, table: str) -> str:
    """The CSV extract of ``table`` if there is one, else the Parquet one."""
    csv = f"{folder.rstrip('/')}/{table}.csv"
    return csv if path_exists(spark, csv) else f"{folder.rstrip('/')}/{table}.parquet"


def _extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    return {table: extract_path(spark, folder, table) for table in etl.LOAD_ORDER}


def load_star(spark: SparkSession, warehouse: str, extracts: str) -> DataFrame:
    """Load all tables strictly, stopping at the first that fails."""
    return etl.etl_full_run(spark, warehouse, _extracts(spark, extracts))


def load_star_tolerantly(spark: SparkSession, warehouse: str, extracts: str) -> DataFrame:
    """Load all tables, setting bad rows aside, and account for every row."""
    return etl.load_audit(spark, warehouse, _extracts(spark, extracts))


def merge_corrections(spark: SparkSession, warehouse: str, extracts: str) -> DataFrame:
    """Merge corrected and late sales and count the facts afterwards."""
    merged = etl.fact_corrections_merge(spark, warehouse, extract_path(spark, extracts, "fact_sales"))
    return merged.groupBy().count()


def next_quarter(spark: SparkSession, star: str, out: str) -> None:
    """Write the forecast of the next quarter, and how past ones did."""
    forecasting.next_quarter_forecast(spark, star).write.mode("overwrite").parquet(f"{out}/forecast")
    forecasting.forecast_backtest(spark, star).write.mode("overwrite").parquet(f"{out}/backtest")


JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame | None]] = {
    "etl": load_star,
    "audited-etl": load_star_tolerantly,
    "merge-corrections": merge_corrections,
    "rep-dashboard": dashboards.write_rep_effectiveness,
    "territory-dashboard": dashboards.write_territory_heatmap,
    "quarterly-dashboard": dashboards.write_quarterly_trends,
    "insights": dashboards.write_insights,
    "train-forecaster": forecasting.demand_forecast_training,
    "next-quarter": next_quarter,
}


def main(arguments: list[str] | None = None) -> int:
    """Run a job and print its report, if it has one; 1 if a load failed."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("first", help="warehouse to load, or star to read")
    parser.add_argument("second", help="extracts to load, or folder to write to")
    given = parser.parse_args(arguments)
    report = JOBS[given.job](build_session(f"salesmart {given.job}"), given.first, given.second)
    if report is None:
        return 0
    report.show(truncate=False)
    return int("status" in report.columns and not report.filter("status = 'failed'").isEmpty())


if __name__ == "__main__":
    raise SystemExit(main())
