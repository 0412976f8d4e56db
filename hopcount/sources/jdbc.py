"""Reading a database table or subquery over JDBC.

The read is split into ``num_partitions`` parallel range queries on a numeric
column when bounds are given; otherwise it is one query. ``fetch_size`` rows
are fetched per round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, dbtable: str, *, driver: str | None = None,
              user: str | None = None, password: str | None = None, fetch_size: int = 1000,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
              .option("fetchsize", str(fetch_size)))
    for key, value in (("driver", driver), ("user", user), ("password", password)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def audit_subquery(table: str, payload_as_text: str = "CAST({c} AS TEXT)") -> str:
    """Subquery selecting the audit columns with the payload as text.

    ``payload_as_text`` is for databases whose unbounded text type has another name."""
    payload = payload_as_text.format(c='"payload"')
    return (f'(SELECT "id", "timestamp", "api_name", {payload} AS "payload" '
            f"FROM {table}) audit_src")
