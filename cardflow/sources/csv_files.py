"""Header CSV files: the hand-off format between pipeline layers.

Reading binds columns by header name and keeps every value as text.
Writing keeps edge blanks, quotes embedded commas, quotes and line breaks,
and can keep empty text apart from null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker the reader treats as null, so that unquoted empty fields read as
# null while quoted empty fields ("") stay empty text.
_NULL_MARKER = "\u0000"


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Read header CSV as text columns bound by header name.

    Empty fields read as null. multi_line allows quoted line breaks; it reads
    each file in one task, so split large inputs into many files.
    """
    df = (spark.read.option("header", True).option("multiLine", multi_line)
          .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False)
          .csv(path))
    if columns is None:
        return df
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def write_csv(df: DataFrame, path: str, keep_empty_text: bool = True) -> None:
    """Write df as a header CSV folder, replacing the folder's earlier content.

    Call it on folders the run owns (see Workspace); the folder is replaced.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""' if keep_empty_text else "")
     .csv(path))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv back with declared types, by header name."""
    text = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_MARKER).option("inferSchema", False).csv(path))
    return text.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
