"""Setup and bronze layers: load raw CSV exports into the lake unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.functions.text import named
from tillhouse.operators.joins import union_all
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.schema import ENTITIES, LOOKUPS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.files import Files, join_path, require_non_blank
from tillhouse.sources.lake import Lake

_BYTES_PER_LINE = 40
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


def load_setup(
    spark: SparkSession, raw_folder: str, lake_root: str
) -> dict[str, DataFrame]:
    """Overwrite both status lookups in the setup layer and return the stored tables."""
    return _load_csv_tables(spark, raw_folder, lake_root, LOOKUPS, None)


def load_bronze(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    exported_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the seven entity tables in the bronze layer and return the stored tables.

    Subsequent merges ignore changes made before `exported_at`.
    """
    return _load_csv_tables(spark, raw_folder, lake_root, ENTITIES, exported_at)


def list_lookup_entries(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the status code and label of every row in the given lookup tables."""
    return union_all(
        df.select(lit(name), df[0], df[1]).toDF(
            "lookup_name", "status_id", "status_label"
        )
        for name, df in lookups.items()
    )


def summarize_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and characters per column, as control totals for source reconciliation."""
    return union_all(_compute_control_totals(name, df) for name, df in tables.items())


def _load_csv_tables(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    table_names: Sequence[str],
    exported_at: datetime | None,
) -> dict[str, DataFrame]:
    """Load each `<name>.csv` using its header for column names. Write nothing if any is missing."""
    require_non_blank(raw_folder=raw_folder, lake_root=lake_root)
    lake = Lake(spark, lake_root)
    paths = {name: join_path(raw_folder, f"{name}.csv") for name in table_names}
    fs = Files(spark, raw_folder)
    missing_paths = [path for path in paths.values() if not fs.exists(path)]
    if missing_paths:
        raise FileNotFoundError(f"missing raw input: {', '.join(missing_paths)}")

    def load_table(name: str) -> DataFrame:
        df = read_csv(spark, paths[name])
        return lake.load(name, df, _estimate_line_count(df), exported_at)

    return dict(zip(table_names, run_concurrently(spark, load_table, table_names)))


def _estimate_line_count(df: DataFrame) -> int:
    """Estimate the line count from the file size, or count rows if any input is compressed."""
    if any(path.endswith(_COMPRESSED_EXTENSIONS) for path in df.inputFiles()):
        return df.count()
    return estimate_size_bytes(df) // _BYTES_PER_LINE


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    column_totals = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(named(name).isNull()).alias("null_count"),
            zeroifnull(F.sum(length(named(name)))).alias("char_total"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_totals).alias("totals")).select(inline("totals"))
