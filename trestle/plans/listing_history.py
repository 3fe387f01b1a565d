"""Every listing's versions over time, and what was on sale when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.session import new_work_dir
from trestle.sources.readers import read_table

VERSION_COLUMNS = ["_id", "updated_at", "created_at", "price", "status", "city"]

#: Steps of price in which the middle price is first sought, each this much dearer than the one before.
PRICE_STEP = 1 / 256


def counted_versions(versions: DataFrame) -> DataFrame:
    """One row for each ``_id`` and ``updated_at``: the latest created, then dearest, then last by status.

    Winners can be judged again together with later rows: the best of all rows is
    always among them.
    """
    best = F.max(F.struct("created_at", "price", "status", "city")).alias("best")
    return versions.groupBy("_id", "updated_at").agg(best).select("_id", "updated_at", "best.*")


def with_validity(versions: DataFrame) -> DataFrame:
    """Number each listing's counted versions and say when each was valid and how it changed the price."""
    by_time = Window.partitionBy("_id").orderBy(F.col("updated_at").asc_nulls_first())
    version = F.row_number().over(by_time)
    return versions.select(
        "*", version.alias("version"),
        F.when(version == 1, F.col("created_at")).otherwise(F.col("updated_at")).alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        (F.col("price") - F.lag("price").over(by_time)).alias("price_change"))


def add_to_history(history: DataFrame | None, versions: DataFrame, out_path: str) -> DataFrame:
    """Write the stored ``history`` with more versions of listings to a new place, and read it back.

    Batches may come in any order.  Only the histories of the listings in the
    batch are worked out anew; the others are copied.
    """
    batch = versions.withColumn("city", F.col("address.city")).select(*VERSION_COLUMNS)
    if history is None:
        rows = with_validity(counted_versions(batch))
    else:
        touched = batch.select("_id").distinct()
        known = history.join(touched, "_id", "left_semi").select(*VERSION_COLUMNS)
        rows = with_validity(counted_versions(known.unionByName(batch))).unionByName(history.join(touched, "_id",
                                                                                                  "left_anti"))
    rows.write.mode("errorifexists").parquet(out_path)
    return versions.sparkSession.read.parquet(out_path)


def listing_history(spark: SparkSession, tables_dir: str, since: str = "2025-07-01T00:00:00Z",
                    out_dir: str | None = None) -> DataFrame:
    """Status and price of every listing over time: one row for each of its versions.

    Writes the history of the versions before ``since`` to ``{out_dir}/earlier``
    and then adds the later ones, to ``{out_dir}/history``.
    """
    path = out_dir or new_work_dir(spark, "listing_history")
    versions = read_table(spark, tables_dir, "properties")
    early = F.coalesce(F.coalesce("updated_at", "created_at") < F.lit(since).cast("timestamp"), F.lit(False))
    earlier = add_to_history(None, versions.where(early), f"{path}/earlier")
    return add_to_history(earlier, versions.where(~early), f"{path}/history").select(
        "_id", "version", "status", "price", "valid_from", "valid_to", "price_change")


def _utc_month(instant: str) -> Column:
    """The first day of an instant's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int")), "month")


def middle_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``middle``, the median of ``value``, exact and without any group in a single task.

    Values are counted in steps that grow with the value.  That tells in which step
    the middle lies, and only the values of that step are then ordered.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"))
    rows = rows.withColumn("step", F.floor(F.signum("value") * F.log1p(F.abs("value")) / PRICE_STEP))
    steps = rows.groupBy(*keys, "step").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    before = F.sum("n").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    steps = (steps.select("*", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(group).alias("total"))
             .withColumn("rank", F.explode(F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))))
             .where("rank > before AND rank <= before + n"))
    counts = (rows.join(steps.select(*keys, "step").distinct(), [*keys, "step"], "left_semi")
              .groupBy(*keys, "step", "value").agg(F.count("*").alias("times")))
    upto = F.sum("times").over(Window.partitionBy(*keys, "step").orderBy("value"))
    counts = counts.withColumn("upto", upto)
    return (steps.join(counts, [*keys, "step"]).where("before + upto >= rank AND before + upto - times < rank")
            .groupBy(*keys).agg(F.avg("value").alias("middle")))


def monthly_market_report(spark: SparkSession, tables_dir: str, first: str = "2024-01", last: str = "2026-04",
                          out_dir: str | None = None) -> DataFrame:
    """How many listings each city had on sale at every month's end, and their median price.

    A version counts for the months that end after it became valid and not after
    the next one did.  The history is written below ``out_dir`` and read from there.
    """
    path = out_dir or new_work_dir(spark, "monthly_market_report")
    history = add_to_history(None, read_table(spark, tables_dir, "properties"), f"{path}/history")
    start = F.greatest(_utc_month("valid_from"), F.lit(f"{first}-01").cast("date"))
    end = F.least(F.add_months(_utc_month("valid_to"), -1), F.lit(f"{last}-01").cast("date"))
    on_sale = (history.where("status = 'FOR_SALE' AND valid_from IS NOT NULL")
               .select(F.lower(F.trim(F.coalesce("city", F.lit("")))).alias("city"), "price", start.alias("start"),
                       end.alias("end"))
               .where("start <= end").select(F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"), "city", "price"))
    counts = on_sale.groupBy("month", "city").agg(F.count("*").alias("on_sale"))
    return counts.join(middle_values(on_sale, ["month", "city"], "price"), ["month", "city"], "left").select(
        "month", "city", "on_sale", F.col("middle").alias("median_price"))


# SQL (DuckDB dialect) stating the same results over the raw tables.
_HISTORY = """
WITH counted AS (
  SELECT *, address.city AS city FROM properties
  QUALIFY row_number() OVER (PARTITION BY _id, updated_at ORDER BY created_at DESC, price DESC, status DESC) = 1),
history AS (
  SELECT _id, CAST(row_number() OVER w AS INTEGER) AS version, status, price,
         CASE WHEN row_number() OVER w = 1 THEN created_at ELSE updated_at END AS valid_from,
         lead(updated_at) OVER w AS valid_to, price - lag(price) OVER w AS price_change, city
  FROM counted WINDOW w AS (PARTITION BY _id ORDER BY updated_at NULLS FIRST))
"""

LISTING_HISTORY_SQL = _HISTORY + "SELECT * EXCLUDE (city) FROM history"

MONTHLY_MARKET_REPORT_SQL = _HISTORY + """,
months AS (SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, lower(trim(coalesce(city, ''))) AS city, count(*) AS on_sale, median(price) AS median_price
FROM history JOIN months ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
WHERE status = 'FOR_SALE'
GROUP BY ALL
"""
