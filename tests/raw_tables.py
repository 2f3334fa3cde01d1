"""Small raw tables written by the tests."""


def write_raw(spark, folder, tables: dict[str, tuple[list[str], list[tuple]]]) -> str:
    """Write small raw tables (all text columns) as Parquet files named after each table."""
    for name, (columns, rows) in tables.items():
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
