"""demandlab: demand and pricing analytics on Spark.

The package turns raw marketplace order extracts into typed tables, builds
point-in-time daily demand series, fits a log-log demand model for every
product and weekly cutoff as one distributed aggregation, keeps the fitted
models in an append-only history and scores what-if prices from it.

Layout:

* ``functions``  - column expressions (parsing dirty strings, Student-t).
* ``sources``    - landing, lake and model-history readers and writers.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - jobs over whole tables: ETL, retraining, backfill, reports.
* ``streaming``  - Structured Streaming variants of ingestion and demand.
"""

__version__ = "0.1.0"
