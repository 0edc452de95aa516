"""The processed-files ledger: a CSV with header, every column a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LEDGER_CSV_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("classification", StringType()),
        StructField("processed_at", StringType()),
    ]
)
LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("classification", StringType()),
        StructField("processed_at", TimestampType()),
    ]
)
# File names come back exactly: white space at the ends, line breaks, quotes and backslashes included.
LEDGER_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Text form of processed_at: milliseconds and a zone offset, e.g. 2026-03-04T10:11:12.345-03:00.
PROCESSED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def typed_ledger(raw: DataFrame) -> DataFrame:
    """All-string ledger rows to typed rows. Names and labels are kept exactly; bad times become NULL."""
    return raw.select(
        "file_name",
        "classification",
        F.try_to_timestamp(F.col("processed_at"), F.lit(PROCESSED_AT_FORMAT)).alias("processed_at"),
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV ledger folder (all strings). Only a missing path means an empty ledger.

    Run folders below ``path`` are read recursively, without turning folder names into columns.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], LEDGER_CSV_SCHEMA)
    return (
        spark.read.schema(LEDGER_CSV_SCHEMA)
        .options(**LEDGER_CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Typed ledger rows from a CSV ledger folder; a ledger that does not exist gives no rows."""
    return typed_ledger(read_ledger_csv(spark, path))


def processed_names(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL file names of a ledger. NULL names match nothing and are dropped here."""
    return ledger.where(F.col("file_name").isNotNull()).select("file_name").distinct()
