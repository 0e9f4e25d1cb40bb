"""tallyflow: word statistics, numeric extremes and JSON vector messages on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), table and stream readers (``sources``), whole jobs
over named tables (``plans``) and Structured Streaming jobs (``streaming``).
Every job is declared with the DataFrame API so Catalyst can prune columns,
push filters into the parquet scan and plan partial aggregation.
"""

__version__ = "0.1.0"
