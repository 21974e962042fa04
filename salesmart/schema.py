"""Warehouse schema of the field-sales star.

Entity keys and ``sale_id`` are BIGINT so the keys never overflow at scale.
Money is exact DECIMAL; strings are unbounded in Spark, so the warehouse
column widths are kept here and checked by the quality jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

DIM_SALES_REP = T.StructType(
    [
        T.StructField("rep_key", T.LongType()),
        T.StructField("rep_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("experience_years", T.IntegerType()),
        T.StructField("performance_tier", T.StringType()),
    ]
)

DIM_DOCTOR = T.StructType(
    [
        T.StructField("doctor_key", T.LongType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("prescription_volume", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("launch_date", T.DateType()),
        T.StructField("patent_status", T.StringType()),
    ]
)

DIM_TERRITORY = T.StructType(
    [
        T.StructField("territory_key", T.LongType()),
        T.StructField("territory_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("market_potential", T.StringType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("date_key", T.LongType()),
        T.StructField("rep_key", T.LongType()),
        T.StructField("doctor_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("territory_key", T.LongType()),
        T.StructField("quantity_sold", T.IntegerType()),
        T.StructField("revenue", T.DecimalType(12, 2)),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
        T.StructField("marketing_spend", T.DecimalType(10, 2)),
    ]
)

# The raw fact extract, in its own column order: revenue comes last and the
# measures arrive as floating point, as exported to CSV.
FACT_EXTRACT = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("date_key", T.LongType()),
        T.StructField("rep_key", T.LongType()),
        T.StructField("doctor_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("territory_key", T.LongType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("discount_percent", T.DoubleType()),
        T.StructField("marketing_spend", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_sales_rep": DIM_SALES_REP,
    "dim_doctor": DIM_DOCTOR,
    "dim_product": DIM_PRODUCT,
    "dim_territory": DIM_TERRITORY,
    "fact_sales": FACT_SALES,
}

# Offered batches and the warehouse table whose rules they follow.
BATCH_TARGET = {
    "fact_sales_batch": "fact_sales",
    "dim_doctor_batch": "dim_doctor",
}

PRIMARY_KEY = {
    "dim_date": "date_key",
    "dim_sales_rep": "rep_key",
    "dim_doctor": "doctor_key",
    "dim_product": "product_key",
    "dim_territory": "territory_key",
    "fact_sales": "sale_id",
    "fact_sales_batch": "sale_id",
    "dim_doctor_batch": "doctor_key",
}

# Columns besides the key that the warehouse declares NOT NULL.
REQUIRED = {"dim_date": ("date",)}

# Fact foreign key column -> dimension table holding that key.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "rep_key": "dim_sales_rep",
    "doctor_key": "dim_doctor",
    "product_key": "dim_product",
    "territory_key": "dim_territory",
}

# Warehouse VARCHAR widths, in characters, by column name.
STRING_WIDTH = {
    "rep_name": 100,
    "doctor_name": 100,
    "specialty": 100,
    "hospital": 100,
    "city": 100,
    "product_name": 100,
    "category": 100,
    "territory_name": 100,
    "region": 50,
    "team": 50,
    "patent_status": 50,
    "month_name": 20,
    "performance_tier": 20,
    "prescription_volume": 20,
    "market_potential": 20,
    "state": 5,
}

# Warehouse numeric types that a wider source value may not fit.
NUMERIC_TYPE = {
    "quantity_sold": T.IntegerType(),
    "population": T.IntegerType(),
    "revenue": T.DecimalType(12, 2),
    "discount_percent": T.DecimalType(5, 2),
    "marketing_spend": T.DecimalType(10, 2),
    "unit_price": T.DecimalType(10, 2),
}

STAR_TABLES = tuple(WAREHOUSE)
ALL_TABLES = STAR_TABLES + tuple(BATCH_TARGET)


def warehouse_schema(table: str) -> T.StructType:
    """Warehouse schema of a table or of the table a batch loads into."""
    return WAREHOUSE[BATCH_TARGET.get(table, table)]
