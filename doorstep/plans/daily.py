"""The daily pipeline, from source export to validated marts.

Scheduling is left to an external scheduler. Each run checkpoints its completed stages, so
rerunning with the same run id resumes from the first incomplete stage.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.lake import jobs as lake_jobs
from doorstep.operators.joins import union_all
from doorstep.sources.files import Folder
from doorstep.sources.layers import LakePaths
from doorstep.warehouse import jobs as warehouse_jobs
from doorstep.warehouse.marts import Marts
from doorstep.warehouse.sharing import get_published_tables
from doorstep.warehouse.star import Warehouse

log = logging.getLogger(__name__)

READY_SIGNAL = "reports_ready"


class DataQualityError(RuntimeError):
    """The loaded star schema failed data quality checks. Deterministic, so never retried."""


@dataclass(frozen=True)
class DailyRun:
    run_id: str
    export: lake_jobs.SourceExport
    lake: LakePaths
    warehouse: Warehouse
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)

    def run(self) -> None:
        """Run the incomplete stages in order, aborting if a stage exhausts its retries."""
        for stage_name, stage_fn in self._stages().items():
            if self.has_finished(stage_name):
                log.info("run %s has already finished %s", self.run_id, stage_name)
                continue
            self._record.create_json(
                f"{stage_name}.json", {"attempts": self._attempt(stage_name, stage_fn)}
            )

    def has_finished(self, stage_name: str = READY_SIGNAL) -> bool:
        """Return whether a stage is checkpointed. Defaults to the final, reports-ready stage."""
        return self._record.exists(f"{stage_name}.json")

    def row_counts(self) -> DataFrame:
        """Return the row count of each dataset that the run writes."""
        spark = self.warehouse.spark
        datasets = {
            "raw": lake_jobs.RawBatch(self.lake.raw).read(spark),
            "cleansed": lake_jobs.read_cleansed(spark, self.lake),
            "curated": lake_jobs.read_curated(spark, self.lake),
            **get_published_tables(self.warehouse),
        }
        return union_all(
            df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
            for name, df in datasets.items()
        )

    @property
    def _record(self) -> Folder:
        return Folder(
            self.warehouse.spark, self.warehouse.path_of(f"runs/{self.run_id}")
        )

    def _stages(self) -> dict[str, Callable[[], object]]:
        spark = self.warehouse.spark
        lake = self.lake
        warehouse = self.warehouse
        return {
            "ingest": lambda: lake_jobs.run_ingest(spark, self.export, lake),
            "lake": lambda: lake_jobs.run_lake(
                spark, lake_jobs.RawBatch(lake.raw), lake
            ),
            "recreate_star": warehouse.recreate,
            "load_star": self._load_star,
            "build_marts": Marts(warehouse).build,
            "test_marts": self._test_marts,
            READY_SIGNAL: lambda: log.info(
                "reports can be read from %s", warehouse.root
            ),
        }

    def _load_star(self) -> None:
        curated = lake_jobs.read_for_loading(self.warehouse.spark, self.lake)
        warehouse_jobs.load(self.warehouse, curated)

    def _test_marts(self) -> None:
        if failed_tests := Marts(self.warehouse).test().failed:
            raise DataQualityError(", ".join(failed_tests))

    def _attempt(self, stage_name: str, stage_fn: Callable[[], object]) -> int:
        """Run a stage with retries and return the number of attempts made."""
        attempt = 1
        while True:
            try:
                stage_fn()
                return attempt
            except Exception as error:
                if attempt > self.retries or isinstance(error, DataQualityError):
                    raise
                log.warning(
                    "attempt %d at %s failed and will be retried: %s",
                    attempt,
                    stage_name,
                    error,
                )
            time.sleep(self.retry_delay.total_seconds())
            attempt += 1
