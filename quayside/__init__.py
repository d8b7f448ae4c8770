"""quayside: a Spark-native data-quality warehouse.

Raw customer, product and order-line feeds land as text. quayside types and
cleans them, checks them against declarative quality rules, keeps every
violation in an audit table, loads the accepted rows into an insert-only star
schema with surrogate keys, logs every run, and reports on the result.

Every job is a DataFrame plan built from ``pyspark.sql.functions``; nothing
routes row data through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
