"""Stored layer tables: bronze, silver and the three gold tables.

Layers are path-addressed folder tables (Parquet by default; pass ``fmt`` to
use another file source). Reads always use the declared schema and column
order, so partition values such as ``000857`` keep their declared type and
partition columns do not move to the end. Writes never overwrite a folder
the same plan reads: callers materialise first (see ``plans.jobs``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.compaction import read_compacted


def read_layer(spark: SparkSession, path: str, layer: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored layer whole, with its declared schema and column order.

    Partition values are parsed with the declared types, so a partition
    ``symbol=000857`` stays the string ``000857``. A folder that holds no
    data files yet reads as zero rows with the schema.
    """
    schema = schemas.LAYER_SCHEMAS[layer]
    try:
        df = spark.read.schema(schema).option("basePath", path).format(fmt).load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    # A partition folder cannot tell an empty ticker from a missing one, and every quote has a ticker.
    named = {c: F.coalesce(c, F.lit("")) for c in schemas.LAYER_PARTITIONS[layer] if c == "symbol"}
    return df.withColumns(named).select(*schema.fieldNames())


def streamed_path(bronze_path: str) -> str:
    """Where streams keep the batches they add to the bronze history at ``bronze_path``.

    Beside the history, not in it: every batch is a folder that a retry can
    replace without touching what other writers appended.
    """
    return f"{bronze_path.rstrip('/')}_streamed"


def read_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """The whole bronze history: appended batches, merged where they were compacted, and streamed ones."""
    streamed = read_layer(spark, streamed_path(bronze_path), "bronze", fmt)
    appended = read_compacted(spark, bronze_path) if fmt == "parquet" else None
    if appended is None:
        appended = read_layer(spark, bronze_path, "bronze", fmt)
    return appended.select(*schemas.BRONZE_COLUMNS).unionByName(streamed)


def write_layer(
    df: DataFrame,
    path: str,
    layer: str,
    mode: str,
    fmt: str = "parquet",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as layer ``layer`` with its partition columns."""
    schema = schemas.LAYER_SCHEMAS[layer]
    rows = df.select(*schema.fieldNames())
    partitions = schemas.LAYER_PARTITIONS[layer]
    if partitions:
        # Gather each partition's rows into few tasks, so a partition gets a
        # few files instead of one per writing task; adaptive execution
        # splits a partition too large for one task and merges small ones.
        rows = rows.hint("rebalance", *partitions)
    writer = rows.write.mode(mode).format(fmt)
    if partitions:
        writer = writer.partitionBy(*partitions)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.save(path)


def append_bronze(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a stamped batch to bronze, one folder per ingestion date.

    Existing files are left untouched. Appending is not idempotent: the same
    batch appended twice is held twice.
    """
    write_layer(batch, path, "bronze", "append", fmt)


def overwrite_silver(silver: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole silver table, partitioned by ingestion date and ticker.

    Static overwrite: partitions absent from the new build disappear.
    """
    write_layer(silver, path, "silver", "overwrite", fmt)


def replace_silver_partitions(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace only the silver partitions that ``rows`` holds; others stay."""
    write_layer(rows, path, "silver", "overwrite", fmt, dynamic=True)


def clear_partitions(spark: SparkSession, folders: Iterable[str], layer: str, fmt: str = "parquet") -> None:
    """Overwrite partitions of a layer with no rows, several at once; ``folders`` are URIs as in ``_metadata.file_path``."""
    held = [f for f in schemas.LAYER_SCHEMAS[layer] if f.name not in schemas.LAYER_PARTITIONS[layer]]
    nothing = spark.createDataFrame([], StructType(held))

    def clear(folder: str) -> None:
        # A URI writes a blank as %20; taken for a path, it would name another folder.
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(folder)).toString()
        nothing.write.mode("overwrite").format(fmt).save(path)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(clear, folders))


GOLD_TABLES = ("top_movers", "volatility", "alerts")


def publish_gold(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Overwrite the three unpartitioned gold tables under ``root``.

    Returns the path of each table. The three writes are separate commits.
    """
    paths = {}
    for name in GOLD_TABLES:
        path = f"{root.rstrip('/')}/{name}"
        write_layer(tables[name], path, name, "overwrite", fmt)
        paths[name] = path
    return paths
