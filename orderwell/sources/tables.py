"""Warehouse storage: Parquet tables with versions under one root folder.

The root is read from the session: ``orderwell.warehouse.dir`` when set,
otherwise a folder under the cluster's shared ``spark.checkpoint.dir``.

Every write of a table goes to a new folder, and a log names the folders that
count. One entry of the log, a single file, switches any number of tables at
once. A job that dies before that leaves the tables as they were, and results read
earlier stay readable, because no file is ever replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "orderwell.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# The log of versions, one row per table written. ``number`` rises from version to
# version; ``build`` marks versions that hold a whole build.
LOG = "_versions"
LOG_SCHEMA = "number long, version string, build boolean, name string, folder string"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        # a checkpoint folder set on the context after start-up
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (a folder all executors share) or {WAREHOUSE_CONF}")
    return value.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/orderwell_warehouse"


def read_if_exists(reader, path: str) -> DataFrame | None:
    """What ``reader`` loads from ``path``, or None if nothing is stored there.

    Any other failure is raised: storage that can't be read for a moment is not empty.
    """
    try:
        return reader(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Warehouse:
    """A set of named tables under ``root``, each with its versions."""

    spark: SparkSession
    root: str

    @classmethod
    def for_mode(cls, spark: SparkSession, mode: str, root: str | None = None) -> "Warehouse":
        """The warehouse of one build mode (``trips`` or ``retail``)."""
        return cls(spark, f"{(root or warehouse_root(spark)).rstrip('/')}/{mode}")

    def log(self) -> DataFrame:
        """Every table written so far: number, version, build, name and folder."""
        stored = read_if_exists(self.spark.read.schema(LOG_SCHEMA).json, f"{self.root}/{LOG}")
        return self.spark.createDataFrame([], LOG_SCHEMA) if stored is None else stored

    def draft(self) -> "Draft":
        """A next version, which nobody sees until it is committed."""
        return Draft(self)

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``table`` whole with ``df`` and return the stored table.

        Reading the stored table back cuts the lineage, so later layers start
        from files rather than recomputing earlier ones.
        """
        draft = self.draft()
        stored = draft.replace(df, table, partition_by)
        draft.commit()
        return stored

    def builds(self, last: int) -> list[str]:
        """The ``last`` latest whole builds, oldest first."""
        found = (self.log().where("build").select("number", "version").distinct()
                     .orderBy(F.desc("number"), F.desc("version")).limit(last).collect())
        return [row.version for row in reversed(found)]

    def folders(self, prefix: str = "", build: str | None = None) -> dict[str, str]:
        """Where the current tables lie, or those of a ``build``; only names that start with ``prefix``."""
        log = self.log().where(F.startswith("name", F.lit(prefix)))
        if build is not None:
            log = log.where(F.col("version") == build)
        latest = Window.partitionBy("name").orderBy(F.desc("number"), F.desc("version"))
        rows = log.withColumn("place", F.row_number().over(latest)).where("place = 1").collect()  # one per table
        return {row.name: f"{self.root}/{row.folder}" for row in rows}

    def read(self, table: str, build: str | None = None) -> DataFrame:
        """The current ``table``, or that of an earlier ``build``."""
        folder = self.folders(table, build).get(table)
        if folder is None:
            raise LookupError(f"{self.root} holds no table {table}")
        return self.spark.read.parquet(folder)

    def exists(self, table: str) -> bool:
        return table in self.folders(table)


@dataclass
class Draft:
    """Tables of a version in the making."""

    warehouse: Warehouse
    version: str = field(default_factory=lambda: uuid.uuid4().hex)
    written: list[tuple[str, str]] = field(default_factory=list)

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as ``table`` of this version and return the stored table."""
        folder = f"{table}/{self.version}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.warehouse.root}/{folder}")
        self.written.append((table, folder))
        return self.warehouse.spark.read.parquet(f"{self.warehouse.root}/{folder}")

    def replace_empty(self, schema: T.StructType, table: str) -> DataFrame:
        """Store an empty ``table`` of ``schema`` (no earlier rows stay current)."""
        return self.replace(self.warehouse.spark.createDataFrame([], schema), table)

    def commit(self, build: bool = False) -> None:
        """Make all tables of this version current in one step.

        The entry is one file, which storage shows whole or not at all. Of two
        versions committed at the same moment, one counts for all tables in both.
        """
        number = (self.warehouse.log().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, self.version, build, *entry) for entry in self.written]
        (self.warehouse.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
             .write.mode("append").json(f"{self.warehouse.root}/{LOG}"))


def register_tables(tables: dict[str, DataFrame], skip_empty: tuple[str, ...] = ()) -> list[str]:
    """Make DataFrames queryable by name with Spark SQL (temporary views).

    Tables named in ``skip_empty`` are registered only when they have rows, as
    optional inputs such as weather are. Returns the names registered.
    """
    done = []
    for name, df in tables.items():
        if name in skip_empty and df.isEmpty():
            continue
        df.createOrReplaceTempView(name)
        done.append(name)
    return done
