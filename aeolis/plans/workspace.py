"""A stored pipeline over one set of feed tables, built once for each state of them and reused.

Reports read the stored warehouse, as a reporting service would; the pipeline
layers they need are built on first use, under the folder the cluster names in
``spark.checkpoint.dir`` (a shared folder every executor can reach), in a
fresh sub-folder per workspace.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.operators import cleaning
from aeolis.plans import pipeline
from aeolis.plans.pipeline import Layout
from aeolis.sources import feeds
from aeolis.sources.storage import scratch_folder, storage_root

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple, "Workspace"] = {}
_INPUTS = ("plant_readings", "complex_readings", "plant_registry")


def input_state(spark: SparkSession, base_dir: str) -> tuple:
    """Figures that change when a file of the feed tables is added, replaced or removed."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{base_dir}/{name}.parquet" for name in _INPUTS]))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())


class Workspace:
    """Stored pipeline layers for the feed tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.layout = Layout(root or scratch_folder(spark, "pipeline"))
        self._built: set[str] = set()
        self._lock = threading.RLock()

    @classmethod
    def for_tables(cls, spark: SparkSession, base_dir: str) -> "Workspace":
        key = (base_dir, storage_root(spark), input_state(spark, base_dir))
        with _LOCK:
            ws = _WORKSPACES.get(key)
            if ws is None:
                ws = cls(spark, base_dir)
                _WORKSPACES[key] = ws
            ws.spark = spark
            return ws

    def _ensure(self, stage: str) -> None:
        """Build the layers up to ``stage`` that are not stored yet; only ``clean`` needs the cleaned feeds of all plants."""
        build = {
            "clean": lambda: pipeline.clean_stage(self.detail_raw(), self.complexes_raw(), self.layout),
        } if stage == "clean" else {
            "scope": lambda: pipeline.scope_loaded_stage(self.spark, self.detail_raw(), self.complexes_raw(), self.registry(), self.layout),
            "analytic": lambda: pipeline.analytic_stage(self.spark, self.layout),
            "warehouse": lambda: pipeline.warehouse_stage(self.spark, self.layout),
        }
        with self._lock:
            for name, run in build.items():
                if name not in self._built:
                    run()
                    self._built.add(name)
                if name == stage:
                    return

    # raw inputs ------------------------------------------------------------
    def detail_raw(self) -> DataFrame:
        return feeds.load_detail(self.spark, self.base_dir)

    def complexes_raw(self) -> DataFrame:
        return feeds.load_complexes(self.spark, self.base_dir)

    def registry(self) -> DataFrame:
        return feeds.load_registry(self.spark, self.base_dir)

    # stored layers ---------------------------------------------------------
    def cleaned(self) -> tuple[DataFrame, DataFrame]:
        self._ensure("clean")
        return (self.spark.read.parquet(self.layout.detail_clean),
                self.spark.read.parquet(self.layout.complexes_clean))

    def scoped(self) -> tuple[DataFrame, DataFrame]:
        self._ensure("scope")
        return (self.spark.read.parquet(self.layout.detail_scoped),
                self.spark.read.parquet(self.layout.complexes_scoped))

    def analytic(self) -> DataFrame:
        self._ensure("analytic")
        return pipeline.read_analytic(self.spark, self.layout)

    def warehouse(self) -> dict[str, DataFrame]:
        self._ensure("warehouse")
        return pipeline.read_warehouse(self.spark, self.layout)

    def table_sizes(self) -> DataFrame:
        self.warehouse()
        return pipeline.table_sizes(self.spark, self.layout)

    def cleaning_reports(self) -> DataFrame:
        return cleaning.union_all([
            cleaning.cleaning_report(self.detail_raw(), "detail"),
            cleaning.cleaning_report(self.complexes_raw(), "complexes"),
        ])
