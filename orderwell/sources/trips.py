"""Monthly trip files: schema validation, drift reconciliation and scanning.

Trip files of different months type some columns differently (for example a
vendor code stored as int in one month and bigint in another). Spark's
multi-path read and ``mergeSchema`` reject such drift, so each file is read on
its own, checked against the trip schema, cast to it and appended by name.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.schemas import TRIP_SCHEMA

log = logging.getLogger(__name__)

# The two monthly trip files the standard build reads, by table name.
DEFAULT_TRIP_TABLES = ("trips_2023_01", "trips_2023_02")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class TripSchemaError(ValueError):
    """A trip file lacks a schema column or types it in a way that cannot be cast."""


def table_path(source_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def cast_status(found: T.DataType | None, expected: T.DataType) -> str:
    """How a found column type relates to the expected type.

    ``ok`` when equal, ``cast`` when every value converts without loss
    (integral to bigint or double, float to double), ``missing`` when absent,
    ``incompatible`` otherwise.
    """
    if found is None:
        return "missing"
    if found == expected:
        return "ok"
    if isinstance(found, _INTEGRAL) and isinstance(expected, (T.LongType, T.DoubleType)):
        return "cast"
    if isinstance(found, T.FloatType) and isinstance(expected, T.DoubleType):
        return "cast"
    return "incompatible"


@dataclass(frozen=True)
class ColumnCheck:
    source: str
    column_name: str
    found_type: str | None
    expected_type: str
    status: str


def check_trip_schema(source: str, schema: T.StructType,
                      expected: T.StructType = TRIP_SCHEMA) -> list[ColumnCheck]:
    """Compare a file schema with the expected one, column by column (names match exactly)."""
    found = {f.name: f.dataType for f in schema.fields}
    out = []
    for field in expected.fields:
        dtype = found.get(field.name)
        out.append(ColumnCheck(
            source=source,
            column_name=field.name,
            found_type=dtype.simpleString() if dtype is not None else None,
            expected_type=field.dataType.simpleString(),
            status=cast_status(dtype, field.dataType),
        ))
    return out


def conform_trip_file(df: DataFrame, source: str,
                      expected: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Cast one trip file to the trip schema, failing with the file and column named."""
    problems = [c for c in check_trip_schema(source, df.schema, expected)
                if c.status in ("missing", "incompatible")]
    if problems:
        detail = ", ".join(f"{p.column_name} ({p.status}: found {p.found_type}, "
                           f"expected {p.expected_type})" for p in problems)
        raise TripSchemaError(f"trip file {source}: {detail}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields])


def read_trip_file(spark: SparkSession, path: str, source: str | None = None,
                   expected: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read one monthly trip file and cast it to the trip schema."""
    source = source or path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
    return conform_trip_file(spark.read.parquet(path), source, expected)


def scan_trip_files(spark: SparkSession, paths: dict[str, str],
                    expected: T.StructType = TRIP_SCHEMA,
                    with_source: bool = False) -> DataFrame:
    """All rows of the given trip files as one table under the trip schema.

    ``paths`` maps a source name to its file. Columns are matched by name;
    repeated rows stay and nothing is repaired. With ``with_source`` a
    ``source`` column names the file each row came from.
    """
    frames = []
    for source, path in paths.items():
        df = read_trip_file(spark, path, source, expected)
        if with_source:
            df = df.withColumn("source", F.lit(source))
        frames.append(df)
    if not frames:
        raise TripSchemaError("no trip files given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def trip_paths(source_dir: str, tables: tuple[str, ...] = DEFAULT_TRIP_TABLES) -> dict[str, str]:
    """Source name to path for the standard monthly trip tables in a folder."""
    return {t: table_path(source_dir, t) for t in tables}


_MONTH_IN_NAME = re.compile(r"(\d{4})[_-](\d{2})$")


def file_month(source: str) -> str:
    """First day of the calendar month a trip file is named for, as ISO text."""
    m = _MONTH_IN_NAME.search(source)
    if not m:
        raise ValueError(f"trip source {source!r} does not end in a year and month")
    return f"{m.group(1)}-{m.group(2)}-01"


def schema_drift_report(spark: SparkSession, paths: dict[str, str],
                        expected: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per (source, column): found type, expected type and status.

    Reads only file footers. The build stops on any ``missing`` or
    ``incompatible`` status (see :func:`conform_trip_file`).
    """
    rows = []
    for source, path in paths.items():
        schema = spark.read.parquet(path).schema
        rows.extend((c.source, c.column_name, c.found_type, c.expected_type, c.status)
                    for c in check_trip_schema(source, schema, expected))
    schema = T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)
