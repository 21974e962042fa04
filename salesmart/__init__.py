"""salesmart: a Spark-native analytics engine for a pharmaceutical field-sales star.

Modules:
    schema, star      warehouse types and the six-table star
    sources           CSV, JDBC, Parquet layouts and the SQL catalog
    operators         views, dashboard feeds, insights, loads and quality checks
    ml                revenue model features, training and scoring (MLlib)
    streaming         Structured Streaming ingest and running aggregates
    plans             jobs over a folder of star tables, one per report or load
"""

__version__ = "0.1.0"
