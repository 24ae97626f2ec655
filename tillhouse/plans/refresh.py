"""Daily pipeline: runs the setup, bronze, silver, gold and publish stages in order."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.dates import today
from tillhouse.operators.joins import union_all
from tillhouse.plans.gold import build_gold
from tillhouse.plans.ingest import load_bronze, load_setup
from tillhouse.plans.publish import publish
from tillhouse.plans.silver import build_silver
from tillhouse.sources.files import Files, join_path, require_non_blank
from tillhouse.sources.lake import BRONZE, GOLD, SETUP, SILVER, Lake
from tillhouse.sources.warehouse import Warehouse, open_warehouse

WAREHOUSE = "warehouse"

Stage = Callable[[], Mapping[str, DataFrame]]

log = logging.getLogger(__name__)


class DailyRun:
    """A resumable full refresh of the lake from raw CSV files.

    Each completed stage is checkpointed under `<lake>/_runs/<run id>`. A retry with the same run
    id skips those stages and reruns the rest. Every stage fully overwrites its tables, so partial
    output from a failed attempt never affects the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        lake_root: str,
        warehouse: str | Warehouse,
        run_id: str,
        layer: str = GOLD,
        run_date: date | None = None,
        exported_at: datetime | None = None,
    ):
        require_non_blank(
            raw_folder=raw_folder, lake_root=lake_root, run_id=run_id, layer=layer
        )
        self._lake = Lake(spark, lake_root)
        self._warehouse = open_warehouse(spark, warehouse)
        self._layer = layer
        self._files = Files(spark, lake_root)
        self._folder = join_path(lake_root, "_runs", run_id)
        self.run_date = self._agree_on_date(run_date)
        exported_at = exported_at or datetime.combine(self.run_date, time())
        self.stages: dict[str, Stage] = {
            SETUP: lambda: load_setup(spark, raw_folder, lake_root),
            BRONZE: lambda: load_bronze(spark, raw_folder, lake_root, exported_at),
            SILVER: lambda: build_silver(spark, lake_root),
            GOLD: lambda: build_gold(spark, lake_root, self.run_date),
            WAREHOUSE: lambda: publish(spark, layer, lake_root, self._warehouse),
        }

    def attempt(self) -> None:
        """Run the pending stages in order. An exception propagates and aborts the later stages."""
        attempts_dir = join_path(self._folder, "attempts")
        attempt_number = len(self._files.files_in(attempts_dir)) + 1
        self._files.create_json(
            attempts_dir, f"{attempt_number}.json", {"run_date": str(self.run_date)}
        )
        for name, run_stage in self.stages.items():
            if self._record(name) is not None:
                log.info("stage %s is already finished", name)
                continue
            log.info("running stage %s, attempt %d", name, attempt_number)
            checkpoint = {"attempt": attempt_number, "tables": list(run_stage())}
            self._files.create_json(self._folder, f"{name}.json", checkpoint)

    def tables(self, stage: str) -> dict[str, DataFrame]:
        """Read a completed stage's output tables from the lake or the warehouse."""
        checkpoint = self._record(stage)
        if checkpoint is None:
            raise LookupError(f"stage {stage} has not finished")
        if stage == WAREHOUSE:
            return {
                n: self._warehouse.read(f"{self._layer}.{n}")
                for n in checkpoint["tables"]
            }
        return {n: self._lake.read(stage, n) for n in checkpoint["tables"]}

    def inventory(self) -> DataFrame:
        """List each completed stage's tables with their row counts and attempt numbers."""
        checkpoints = {stage: self._record(stage) for stage in self.stages}
        return union_all(
            df.select(
                lit(stage).alias("layer"),
                lit(name.lower()).alias("table_name"),
                lit(checkpoint["attempt"]).alias("attempt"),
                count("*").alias("row_count"),
            )
            for stage, checkpoint in checkpoints.items()
            if checkpoint is not None
            for name, df in self.tables(stage).items()
        )

    def _agree_on_date(self, requested_date: date | None) -> date:
        """Reuse the first attempt's run date, so a retry after midnight reports the same month."""
        first_attempt = self._record("attempts/1")
        if first_attempt is None:
            return requested_date or today()
        recorded_date = date.fromisoformat(first_attempt["run_date"])
        if requested_date not in (None, recorded_date):
            raise ValueError(
                f"this run was started for {recorded_date}, not {requested_date}"
            )
        return recorded_date

    def _record(self, name: str) -> dict[str, Any] | None:
        path = join_path(self._folder, f"{name}.json")
        return self._files.read_json(path) if self._files.exists(path) else None


def refresh(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    warehouse: str | Warehouse,
    layer: str = GOLD,
    run_date: date | None = None,
    run_id: str | None = None,
    exported_at: datetime | None = None,
) -> DailyRun:
    """Rebuild every layer from the raw files, publish `layer`, and return the completed run.

    Pass the `run_id` of an interrupted run to resume it. Without one, everything is rebuilt.
    `exported_at` is when the files were extracted from the source, and defaults to midnight UTC at
    the start of the run date. Subsequent merges ignore changes older than this timestamp.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("run id %s", run_id)
    run = DailyRun(
        spark, raw_folder, lake_root, warehouse, run_id, layer, run_date, exported_at
    )
    run.attempt()
    return run
