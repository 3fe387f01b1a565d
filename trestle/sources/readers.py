"""Readers: every table is read under its declared schema, never inferred."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.sources.catalog import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Only the columns a job later selects are read (Parquet column pruning),
    and filters on them reach the scan as pushed predicates.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or nothing if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_scan(spark: SparkSession, tables_dir: str, name: str = "order_items") -> DataFrame:
    """All stored rows of a relational table, repeats and nulls kept."""
    return read_table(spark, tables_dir, name)


def collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings flattened to id, city, coordinates and amenity count.

    Coordinates are read with ``get`` so a short array yields null instead of
    an error; the amenity count keeps null for a null array and counts null
    elements.
    """
    props = read_table(spark, tables_dir, "properties")
    coords = F.col("location.coordinates")
    return props.select(
        "_id",
        F.col("address.city").alias("city"),
        F.get(coords, 0).alias("lon"),
        F.get(coords, 1).alias("lat"),
        F.when(F.col("amenities").isNull(), F.lit(None).cast("int"))
        .otherwise(F.size("amenities")).alias("amenity_count"),
    )


# SQL (DuckDB dialect): every stored order line, repeats included.
TABLE_SCAN_SQL = "SELECT id, order_id, menu_item_id, qty, unit_price_cents FROM order_items"
