"""Input tables: one Parquet file or folder per table, read with its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under a folder of input tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema (never inferred)."""
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(
        *schema.fieldNames()
    )


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed quote responses, in ``parquet`` or JSON-lines ``json`` files.

    The envelope schema is declared, so a ticker such as ``000857`` stays a
    string, a NULL body stays NULL and long bodies are kept whole.
    """
    reader = spark.read.schema(schemas.RESPONSES)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path).select(*schemas.RESPONSE_COLUMNS)
