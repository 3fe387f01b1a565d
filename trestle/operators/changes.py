"""Foreign-key actions as DataFrame jobs.

Parquet tables cannot be updated in place, so a delete or key change
produces new versions of the affected tables, written to a new location.
Keys to change arrive as a (small) DataFrame; every step is a join on the
key, so nothing is collected to the driver except the yes/no answer to
"is anything blocking this change".
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_frame(spark: SparkSession, keys: Iterable[int] | DataFrame, dtype: str = "bigint") -> DataFrame:
    """Keys as a one-column DataFrame named ``key``."""
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast(dtype).alias("key")).distinct()
    return spark.createDataFrame([(int(k),) for k in keys], f"key {dtype}").distinct()


def mapping_frame(spark: SparkSession, mapping: Mapping[int, int] | DataFrame) -> DataFrame:
    """An old-to-new key mapping as columns ``old``, ``new``."""
    if isinstance(mapping, DataFrame):
        return mapping.select(F.col(mapping.columns[0]).cast("bigint").alias("old"),
                              F.col(mapping.columns[1]).cast("bigint").alias("new"))
    return spark.createDataFrame([(int(o), int(n)) for o, n in mapping.items()],
                                 T.StructType([T.StructField("old", T.LongType()),
                                               T.StructField("new", T.LongType())]))


def referencing_rows(child: DataFrame, fk: str, keys: DataFrame) -> DataFrame:
    """Child rows whose ``fk`` is one of ``keys`` (a semi-join on the key)."""
    return child.join(keys.select(F.col("key").alias(fk)), fk, "left_semi")


def without_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """All rows except those whose ``column`` is one of ``keys`` (repeats kept)."""
    return table.join(keys.select(F.col("key").alias(column)), column, "left_anti")


def set_null_where(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Clear ``column`` where it is one of ``keys``; every row is kept.

    The key list is joined with a presence flag rather than filtered, so the
    output has exactly the input's rows and column order.
    """
    flag = keys.select(F.col("key").alias(column), F.lit(True).alias("__hit")).distinct()
    dtype = table.schema[column].dataType
    return (table.join(flag, column, "left")
            .withColumn(column, F.when(F.col("__hit"), F.lit(None).cast(dtype))
                        .otherwise(F.col(column)))
            .select(*table.columns))


def remap(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` values found in ``mapping.old`` with ``mapping.new``."""
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("__new"))
    return (table.join(m, column, "left")
            .withColumn(column, F.coalesce(F.col("__new"), F.col(column)).cast(
                table.schema[column].dataType))
            .select(*table.columns))
