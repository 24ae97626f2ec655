"""Read and write CSV files with a uniform schema: raw input files and table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    A byte-order mark is dropped and empty fields become null. Short lines are padded and long lines
    are truncated. Each line is one record, so large files can be split across tasks.
    """
    return spark.read.csv(str(path), header=True, inferSchema=False, mode="PERMISSIVE")


def export_csv(
    df: DataFrame, path: str, header: bool = False, compression: str | None = None
) -> None:
    """Write CSV to a new directory, failing if it exists. String values are trimmed."""
    writer = df.write.mode("errorifexists")
    writer.csv(str(path), header=header, lineSep="\n", compression=compression)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a headerless CSV export by column position. Multiline values are supported."""
    return spark.read.csv(
        str(path), schema=schema, header=False, multiLine=True, lineSep="\n"
    )
