"""Route checked rows to a valid table or a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.session import run_concurrently
from tillhouse.sources.lake import QUARANTINE, Lake
from tillhouse.sources.scratch import materialize


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def store_and_quarantine(
    lake: Lake,
    layer: str,
    name: str,
    checked_df: DataFrame,
    verdict: str,
    accepted_columns: Sequence[Column | str],
    rejected_columns: Sequence[Column | str],
) -> QuarantineResult:
    """Write valid rows to `<layer>/<name>_valid` and the rest to `quarantine/<name>_rejected`.

    A row is valid if its `verdict` column is null. Validation is evaluated only once, so every row
    is written to exactly one of the two tables.
    """
    is_valid = col(verdict).isNull()
    routed_df = materialize(
        checked_df.select(
            when(is_valid, struct(*accepted_columns)).alias(layer),
            when(~is_valid, struct(*rejected_columns)).alias(QUARANTINE),
        )
    )
    table_by_layer = {layer: f"{name}_valid", QUARANTINE: f"{name}_rejected"}

    def write_table(target_layer: str) -> DataFrame:
        df = routed_df.filter(col(target_layer).isNotNull()).select(f"{target_layer}.*")
        return lake.store(target_layer, table_by_layer[target_layer], df)

    return QuarantineResult(*run_concurrently(lake.spark, write_table, table_by_layer))
