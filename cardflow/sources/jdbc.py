"""Database tables through JDBC: parallel reads and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 8, properties: dict | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Read a table, split over num_partitions readers on a numeric column.

    Without bounds the caller's column range is looked up with one
    aggregate query first, so each reader scans a slice of the key range.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).first()
        lower_bound = int(bounds["lo"] or 0)
        upper_bound = int(bounds["hi"] or 0) + 1
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10000) -> None:
    """Replace every row of an existing table, keeping its declared types and keys."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
