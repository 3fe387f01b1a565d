"""Writers: JSON lines, typed tables created only when absent, clustered layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, nesting kept and nulls written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every declared column to its declared type; values that do not fit become null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def create_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table unless one already exists at ``path``; return the stored rows."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], tie_breaker: str = "id",
                    partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``keys`` so key filters skip files.

    Each output file then covers a narrow, non-overlapping key range and its
    Parquet footer records min/max per column, so an equality or range
    filter on the keys reads only the files (and row groups) that can match.
    The tie-breaker column lets a very frequent key spread over several
    files instead of forcing one task to write all of its rows.  Without an
    explicit ``partitions`` the session's shuffle partition count applies and
    adaptive execution coalesces small ranges, so file sizes follow the data.
    """
    order = [*keys, tie_breaker] if tie_breaker and tie_breaker not in keys else list(keys)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    (ranged.sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(path))


#: Each key is cut into two to this power ranges to place a row on the curve.
CURVE_BITS = 6

#: Rows from which the ranges are taken; they decide how well files are skipped, not what is written.
CURVE_SAMPLE = 10_000


def curve_place(df: DataFrame, keys: Sequence[str], id_col: str) -> Column:
    """A row's place on a curve through the space of ``keys`` that keeps rows with near values of every key together.

    The range numbers of all keys are interleaved bit by bit.  Ranges hold about
    equally many rows; null stands before all values.
    """
    values = [F.col(key).alias(f"k{n}") for n, key in enumerate(keys)]
    sample = df.orderBy(F.xxhash64(id_col)).limit(CURVE_SAMPLE).select(*values).collect()
    place = F.lit(0).cast("long")
    for n, key in enumerate(keys):
        known = sorted(row[n] for row in sample if row[n] is not None)
        cuts = sorted({known[len(known) * k >> CURVE_BITS] for k in range(1, 1 << CURVE_BITS)}) if known else []
        number = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), F.col(key).__ge__)),
                            F.lit(0)) if cuts else F.lit(0)
        for bit in range(CURVE_BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("long"),
                                        bit * len(keys) + len(keys) - 1 - n)
    return place


def write_interleaved(df: DataFrame, path: str, keys: Sequence[str], id_col: str,
                      partitions: int | None = None) -> None:
    """Write one copy of ``df`` whose files each cover narrow ranges of every key, so filters on any of them skip files."""
    order = ["_place", id_col]
    placed = df.withColumn("_place", curve_place(df, keys, id_col))
    ranged = placed.repartitionByRange(partitions, *order) if partitions else placed.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).drop("_place").write.mode("errorifexists").parquet(path)
