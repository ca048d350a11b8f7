"""feedlens: product analytics for a social app's feed and messenger event logs, on Spark.

Every operator is a function from DataFrames to a DataFrame built only from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans
the shuffles. Jobs in ``feedlens.plans`` chain the operators into the daily reports, the
slice table, the first-seen store and the fifteen-minute anomaly alerts;
``feedlens.streaming`` runs the intraday metrics and alerts as Structured Streaming.
"""

__version__ = "0.1.0"
