"""Every version of a doctor's record, with the dates between which it held.

The insert-only load keeps the first record of a doctor for good. The history
takes the changes: a new version is appended when an offered record says
something new. Stored versions are never touched; when one ends follows from
the start of the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.operators.load import dimension_dispositions
from salesmart.schema import DIM_DOCTOR
from salesmart.sources.warehouse import Warehouse

TABLE = "dim_doctor_history"
KEY, *ATTRIBUTES = DIM_DOCTOR.names
STORED = [KEY, "version", *ATTRIBUTES, "valid_from"]


def says_the_same(a: Column, b: Column) -> Column:
    """Whether two texts differ at most in case, Unicode normal form or white
    space at their ends. NULL is the same as NULL only."""
    folded = [F.collate(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""), "UNICODE_CI") for x in (a, b)]
    return F.coalesce(folded[0] == folded[1], a.isNull() & b.isNull())


def stored_versions(warehouse: Warehouse) -> DataFrame:
    """All versions so far; doctors without one start with their stored record."""
    doctors = warehouse.read("dim_doctor").select(
        KEY, F.lit(1).alias("version"), *ATTRIBUTES, F.lit(None).cast("date").alias("valid_from")
    )
    if not warehouse.exists(TABLE):
        return doctors
    known = warehouse.spark.read.parquet(warehouse.path(TABLE)).select(*STORED)
    return known.unionByName(doctors.join(known.select(KEY), KEY, "left_anti"))


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, the start of the doctor's next version, and
    ``is_current``. A doctor has at most one version per load."""
    following = W.partitionBy(KEY).orderBy("version")
    return versions.select(
        *STORED,
        F.lead("valid_from").over(following).alias("valid_to"),
        F.lead("version").over(following).isNull().alias("is_current"),
    )


def record_doctors(warehouse: Warehouse, offered: DataFrame, load_date: dt.date, load_id: str) -> DataFrame:
    """Take ``offered`` doctors into the history as of ``load_date``; returns
    all versions of all doctors.

    Only the first valid row per doctor counts. Rows without a key or with an
    over-long text are quarantined with their reason. Offering the same rows
    again changes nothing, so a stopped run is simply repeated.
    """
    versions = stored_versions(warehouse)
    judged = materialize(dimension_dispositions(versions.limit(0), offered).select(*DIM_DOCTOR.names, "disposition", "reason"))
    current = versions.groupBy(KEY).agg(F.max_by(F.struct("version", *ATTRIBUTES), "version").alias("now"))
    same = [says_the_same(F.col(name), F.col("now")[name]) for name in ATTRIBUTES]
    news = (
        judged.filter("disposition = 'loaded'")
        .join(current, KEY, "left")
        .filter(F.col("now").isNull() | ~F.forall(F.array(*same), lambda alike: alike))
        .select(
            KEY, (F.coalesce(F.col("now.version"), F.lit(0)) + 1).alias("version"), *ATTRIBUTES,
            F.lit(load_date).alias("valid_from"),
        )
    )
    first = versions if not warehouse.exists(TABLE) else versions.join(
        warehouse.spark.read.parquet(warehouse.path(TABLE)).select(KEY), KEY, "left_anti"
    )
    added = materialize(first.unionByName(news))
    unfinished = warehouse.unfinished_run(load_id)
    run_id = unfinished[1] if unfinished else warehouse.record_intent(load_id, TABLE, 0)
    quarantined = judged.filter("disposition = 'quarantined'").drop("disposition")
    warehouse.overwrite_partition(f"{TABLE}_quarantine", "run_id", run_id, quarantined)
    warehouse.append(TABLE, added)
    warehouse.record_commit(load_id, TABLE, 0, run_id)
    return with_validity(warehouse.spark.read.parquet(warehouse.path(TABLE)))
