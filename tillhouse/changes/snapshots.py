"""Diff two full snapshots of a table, for sources that have no change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from tillhouse.functions.text import named, concat_matching_names, has_multiple_values


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ids whose distinct rows differ, labeled `added`, `removed` or `changed`.

    For a changed id, `changed_columns` lists the columns with more than one value across its old
    and new rows. Rows with a null id are ignored. The snapshots are compared by aggregation, so
    duplicate rows are combined map-side before the shuffle.
    """
    in_old = col("_in_old")
    in_new = col("_in_new")
    versions = (
        old.withColumn("_is_new", lit(False))
        .unionByName(new.withColumn("_is_new", lit(True)))
        .dropna(subset=key)
        .groupBy(*[named(name) for name in old.columns])
        .agg(
            bool_or(~col("_is_new")).alias("_in_old"),
            bool_or("_is_new").alias("_in_new"),
        )
    )
    change_kind = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    changed_columns = concat_matching_names(
        {name: has_multiple_values(named(name)) for name in old.columns if name != key}
    )
    return (
        versions.groupBy(key)
        .agg(
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
        )
        .dropna(subset="change_kind")
    )
