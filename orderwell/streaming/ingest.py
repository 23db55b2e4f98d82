"""Streaming landing of monthly trip files into the raw orders table.

Trip files of different months type some columns differently, and a streaming
file source needs one schema, so the stream tracks landed file paths (a
``binaryFile`` listing without content) and each micro-batch reads its new
files with per-file schema reconciliation. Progress lives in the checkpoint,
so a restarted stream resumes after the last committed batch. Each batch
writes its own ``batch_id`` partition with overwrite: a replayed batch
replaces its earlier attempt instead of adding rows, so every file lands
exactly once. Order ids run on from batch to batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderwell.operators import conform
from orderwell.schemas import RAW_ORDER_COLUMNS
from orderwell.sources.tables import read_if_exists
from orderwell.sources.trips import read_trip_file

# Columns of Spark's binaryFile source; only the path is selected, so file
# contents are never read by the listing stream.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Beside the batches: how many rows each holds. Readers of the table skip this folder.
SIZES = "_sizes"
# Landed files that one batch takes at most.
FILES_PER_BATCH = 256


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of newly landed Parquet file paths under ``landing_dir`` (any depth)."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch)
            .load(landing_dir)
            .select("path"))


def source_of(path: str) -> str:
    """Landed table name of a file: its parent folder, or the file name itself."""
    parts = path.rstrip("/").split("/")
    name = parts[-1]
    if name.startswith("part-") and len(parts) > 1:
        name = parts[-2]
    return name.removesuffix(".parquet")


def numbered(rows: DataFrame, first: int, id_col: str) -> tuple[DataFrame, int]:
    """``rows`` with ids from ``first`` on without gaps, and how many rows there are.

    Tasks number their own rows after counting those of the tasks before them, so
    nothing is shuffled. Both passes read the same files in the same parts.
    """
    sizes = dict(rows.groupBy(F.spark_partition_id().alias("task")).count().collect())  # one row per task
    starts, total = [], 0
    for task in range(max(sizes, default=-1) + 1):
        starts.append((task, first + total))
        total += sizes.get(task, 0)
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "_task int, _first long"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's place in its task
    return (rows.select("*", F.spark_partition_id().alias("_task"), place.alias("_place")).join(offsets, "_task")
                .withColumn(id_col, F.col("_first") + F.col("_place")).drop("_task", "_place", "_first"), total)


def read_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed trip files, one at least, as one table under the trip schema."""
    return reduce(DataFrame.unionByName, [read_trip_file(spark, p, source_of(p)) for p in sorted(paths)])


def conform_landed(spark: SparkSession, paths: list[str], first: int) -> tuple[DataFrame, int]:
    """Read landed trip files under the trip schema and map them to raw orders with ids from ``first`` on."""
    placed, rows = numbered(read_landed(spark, paths), first, "_batch_place")
    return conform.trips_to_orders(placed, id_col="_batch_place").select(*RAW_ORDER_COLUMNS), rows


def ingest_batch(spark: SparkSession, table_dir: str):
    root = table_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch holds a handful of file paths; only the paths reach the driver.
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        sizes = read_if_exists(spark.read.schema("batch long, rows long").json, f"{root}/{SIZES}")
        # a repeated batch starts where its first attempt did
        before = 0 if sizes is None else sizes.where(F.col("batch") < batch_id).agg(F.sum("rows")).first()[0] or 0
        orders, rows = conform_landed(spark, paths, before + 1)
        orders.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        (spark.createDataFrame([(batch_id, rows)], "batch long, rows long").coalesce(1)
              .write.mode("overwrite").json(f"{root}/{SIZES}/of={batch_id}"))
    return handle


def start_trip_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the landing stream; with ``available_now`` it stops once all landed files are in."""
    writer = (landed_files(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(ingest_batch(spark, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_raw_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed raw orders table in the 14-column order record."""
    return spark.read.parquet(table_dir).select(*RAW_ORDER_COLUMNS)
