"""Radius search, distances and a grid-cell layout for point data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.functions.geo import (
    EARTH_RADIUS_M, haversine_m, in_box, point_lat, point_lon, search_box, usable_point)


def with_point(df: DataFrame, location: str = "location") -> DataFrame:
    """Keep rows with a usable point and expose it as ``lon``/``lat`` columns."""
    return (df.where(usable_point(location))
            .withColumn("lon", point_lon(location)).withColumn("lat", point_lat(location)))


def geo_distance(df: DataFrame, lon: float, lat: float, out: str = "distance_m",
                 radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Add the great-circle distance from (lon, lat) to each row's ``lon``/``lat``."""
    return df.withColumn(out, haversine_m(F.col("lon"), F.col("lat"), lon, lat, radius_m))


def radius_search(df: DataFrame, lon: float, lat: float, max_m: float,
                  radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Rows within ``max_m`` metres of (lon, lat), with ``distance_m``.

    A bounding box (split at the 180th meridian, open at the poles) is
    applied first; it is a plain range filter, so on stored tables it
    reaches the scan, and only rows inside the box pay for trigonometry.
    """
    box = search_box(lon, lat, max_m, radius_m)
    near = df.where(in_box(F.col("lon"), F.col("lat"), box))
    return geo_distance(near, lon, lat, radius_m=radius_m).where(F.col("distance_m") <= max_m)


def cell_columns(df: DataFrame, cell_deg: float) -> DataFrame:
    return (df.withColumn("cell_lat", F.floor(F.col("lat") / cell_deg).cast("int"))
              .withColumn("cell_lon", F.floor(F.col("lon") / cell_deg).cast("int")))


def write_cell_index(df: DataFrame, path: str, cell_deg: float) -> None:
    """Write points partitioned by latitude band and sorted by cell and id.

    Range partitioning on (cell_lat, cell_lon, _id) lets a crowded cell
    spread over several tasks and files instead of one; sorting keeps each
    file's ``cell_lon`` and ``lon`` ranges tight for Parquet statistics.
    """
    (cell_columns(df, cell_deg)
     .repartitionByRange("cell_lat", "cell_lon", "_id")
     .sortWithinPartitions("cell_lat", "cell_lon", "_id")
     .write.mode("errorifexists").partitionBy("cell_lat").parquet(path))


def cell_radius_search(index: DataFrame, lon: float, lat: float, max_m: float,
                       cell_deg: float, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Radius search over a table written by ``write_cell_index``.

    The box becomes a filter on the partition column ``cell_lat`` (partition
    pruning: unrelated latitude bands are never listed or read) and on
    ``cell_lon`` (row-group skipping), then the exact distance test.
    """
    lat_lo, lat_hi, lon_ranges = search_box(lon, lat, max_m, radius_m)
    cells = F.col("cell_lat").between(math.floor(lat_lo / cell_deg), math.floor(lat_hi / cell_deg))
    lon_cells = F.lit(False)
    for lo, hi in lon_ranges:
        lon_cells = lon_cells | F.col("cell_lon").between(math.floor(lo / cell_deg),
                                                          math.floor(hi / cell_deg))
    return radius_search(index.where(cells & lon_cells), lon, lat, max_m, radius_m)
