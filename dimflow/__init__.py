"""dimflow: dimensional ETL and analytics on Spark DataFrames.

Loads raw deliveries with declared types (quarantining rows that do not
convert), builds dictionary dimensions with dense surrogate keys, encodes
comma-separated attribute lists as key arrays, assembles a fanned-out fact
table, applies merge updates and data-quality checks, and runs reports over
the resulting film-ratings warehouse.  Every step is a DataFrame plan that
Spark partitions and shuffles; nothing is collected whole on the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "spec", "session"]
