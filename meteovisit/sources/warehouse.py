"""Publishing tables and views into a layered warehouse (staging, core, marts, audit).

Each publish writes a complete new version folder and only then points the
catalog's name at it, so a reader sees the old or the new table and never a
mix; a failed write leaves the old version in place.  A job may therefore
read the table it replaces.  Row counts are observed during the write
instead of a second pass over the data.

Versions are never removed here: the library deletes nothing it did not
create in the same run, so pruning old versions is an operator's task.
The pointer update assumes one writer per table at a time.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.meteovisit.warehouse"
_COMMITTED_MARKER = "_SUCCESS"


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Explicit root, else ``spark.meteovisit.warehouse``, else the session's ``spark.sql.warehouse.dir``."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


@dataclass
class Published:
    layer: str
    name: str
    kind: str
    rows: int
    location: str | None = None
    schema: object = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The published version itself (not whatever the catalog points at later)."""
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(self.location)


class Warehouse:
    """A warehouse rooted at a shared folder, with one catalog namespace per layer."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = warehouse_root(spark, root)

    # ----------------------------------------------------------------- paths
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def _latest_version(self, layer: str, name: str) -> str | None:
        fs, base = self._fs(self.table_dir(layer, name))
        if not fs.exists(base):
            return None
        versions = sorted(
            str(st.getPath().getName())
            for st in fs.listStatus(base)
            if st.isDirectory() and str(st.getPath().getName()).startswith("v")
        )
        for version in reversed(versions):
            candidate = f"{self.table_dir(layer, name)}/{version}"
            cfs, marker = self._fs(f"{candidate}/{_COMMITTED_MARKER}")
            if cfs.exists(marker):
                return candidate
        return None

    # ------------------------------------------------------------- catalog
    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")

    def _point(self, layer: str, name: str, location: str) -> None:
        """Let readers of ``layer.name`` see the files at ``location``.

        The name is a view over one version's files and is replaced in a
        single catalog statement, so readers find it throughout, even when the
        columns change.
        """
        self._show(layer, name, f"SELECT * FROM parquet.`{location}`")

    def _show(self, layer: str, name: str, sql: str) -> None:
        self.ensure_namespace(layer)
        ident = f"`{layer}`.`{name}`"
        if self.spark.catalog.tableExists(f"{layer}.{name}") and not self._is_view(layer, name):
            self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {ident} AS {sql}")

    def _is_view(self, layer: str, name: str) -> bool:
        return self.spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW"

    def ensure_table(self, layer: str, name: str, schema) -> None:
        """Create the namespace and an empty typed table if absent; an existing table is left alone."""
        if self.exists(layer, name):
            return
        empty = self.spark.createDataFrame([], schema)
        self.publish_table(empty, layer, name)

    # ------------------------------------------------------------ publish
    def publish_table(self, df: DataFrame, layer: str, name: str) -> Published:
        """Replace ``layer.name`` whole with ``df``; returns the rows written."""
        version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        location = f"{self.table_dir(layer, name)}/{version}"
        obs = Observation(f"rows_{layer}_{name}_{version}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
        rows = int(obs.get["rows"])
        written = self.spark.read.parquet(location).schema
        self._point(layer, name, location)
        return Published(layer, name, "table", rows, location, written)

    def publish_view(self, sql: str, layer: str, name: str) -> Published:
        """Create or replace the view ``layer.name`` defined by ``sql`` over published tables."""
        self._show(layer, name, sql)
        rows = self.spark.table(f"`{layer}`.`{name}`").count()
        return Published(layer, name, "view", rows)

    # --------------------------------------------------------------- read
    def table(self, layer: str, name: str) -> DataFrame:
        """The current version of a published table or view."""
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            return self.spark.table(f"`{layer}`.`{name}`")
        location = self._latest_version(layer, name)
        if location is None:
            raise LookupError(f"table {layer}.{name} has not been published under {self.root}")
        self._point(layer, name, location)
        return self.spark.table(f"`{layer}`.`{name}`")

    def published(self, layer: str, name: str) -> DataFrame:
        """The latest version's own files, which a later publish of the same table leaves as they are."""
        return self.spark.read.parquet(self._latest_version(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}") or self._latest_version(layer, name) is not None


def rows_written_frame(spark: SparkSession, published: list[Published]) -> DataFrame:
    """``table_name, rows_written`` for a list of publishes."""
    rows = [(f"{p.layer}.{p.name}", int(p.rows)) for p in published]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
