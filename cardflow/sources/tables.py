"""Source tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow import schemas


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`, typed as declared."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = schemas.SOURCE_TABLES.get(name)
    return conform_to(df, schema) if schema is not None else df


class SourceTables:
    """Lazy access to the card data set stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCE_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def message_glob(self) -> tuple[str, str]:
        """(base path, glob) that a file stream source reads the topic table from."""
        return self.folder, f"{self.folder}/transaction_messages.parq[u]et"
