"""Real-estate listing jobs: current versions, geographic and text search.

Listings may be stored in several versions under one ``_id``; every job
reads the current version (latest ``updated_at``, null oldest, then larger
``created_at``, then larger ``price``), which ``latest_versions`` picks with
a grouped ``max_by`` -- a result independent of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import StopWordsRemover

from trestle.functions.geo import EARTH_RADIUS_M, haversine_m, in_box, point_lat, point_lon, search_box, usable_point
from trestle.functions.text import analyze
from trestle.operators.dedup import latest_versions, version_order
from trestle.operators.geo import (
    cell_radius_search, geo_distance as add_distance, radius_search, with_point, write_cell_index)
from trestle.operators.search_index import add_batch, batches, ranked_search, search
from trestle.operators.text import (
    analysed_query, field_text_scores, porter_field_terms, postings, rank_rows)
from trestle.session import new_work_dir
from trestle.sources.readers import read_table, stored_table
from trestle.sources.writers import read_json_lines, write_interleaved, write_json_lines

VERSION_COLUMNS = ("updated_at", "created_at", "price")


def current_listings(spark: SparkSession, tables_dir: str, columns: list[str],
                     where: Column | None = None) -> DataFrame:
    """The current version of every listing, carrying only ``columns``; with ``where``, of those that meet it.

    Only a listing with some version that meets ``where`` can meet it now, so the
    scan finds these first and no versions of others are merged.
    """
    props = read_table(spark, tables_dir, "properties")
    needed = list(dict.fromkeys([*columns, *VERSION_COLUMNS, "title", "status", "type"]))
    if where is None:
        return latest_versions(props.select("_id", *needed), "_id", columns)
    candidates = props.where(where).select("_id").distinct()
    return latest_versions(props.select("_id", *needed).join(candidates, "_id", "left_semi"), "_id",
                           columns).where(where)


def merge_listing_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of listing versions into a merged listings table."""
    return latest_versions(current.unionByName(batch, allowMissingColumns=True), "_id",
                           [c for c in current.columns if c != "_id"])


def merge_into_listings(spark: SparkSession, listings_path: str, batch: DataFrame,
                        out_path: str) -> DataFrame:
    """Upsert a later batch of listing versions into a stored merged listings table.

    The merged result is written to ``out_path`` (a new location; the stored
    table is still being read) and returned read back.
    """
    stored = spark.read.parquet(listings_path)
    merged = merge_listing_versions(stored, batch.select(*stored.columns))
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def latest_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all listing versions into one row per ``_id`` and write the table.

    Returns the written table read back.  Later batches are merged with
    ``merge_listing_versions``, which gives the same rows as merging all at once.
    """
    cols = ["title", "status", "price", "updated_at", "created_at", "type"]
    merged = current_listings(spark, tables_dir, cols)
    path = out_dir or new_work_dir(spark, "latest_listings")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("_id", "title", "status", "price", "updated_at")


def merge_listing_batch(spark: SparkSession, tables_dir: str, since: str = "2025-07-01T00:00:00Z",
                        out_dir: str | None = None) -> DataFrame:
    """Upsert the listing versions from ``since`` on into the stored merge of all earlier ones.

    Both the stored table and the merged one are written below ``out_dir``.
    Returns one row per listing with ``change``: inserted, updated or kept.
    """
    path = out_dir or new_work_dir(spark, "merge_listing_batch")
    versions = read_table(spark, tables_dir, "properties")
    early = F.coalesce(F.coalesce("updated_at", "created_at") < F.lit(since).cast("timestamp"), F.lit(False))
    latest_versions(versions.where(early)).write.mode("errorifexists").parquet(f"{path}/stored")
    rows = (spark.read.parquet(f"{path}/stored").withColumn("late", F.lit(False))
            .unionByName(versions.where(~early).withColumn("late", F.lit(True))))
    columns = [c for c in versions.columns if c != "_id"]
    best = F.max_by(F.struct(*columns, "late"), version_order(extra=("title", "status", "type"))).alias("best")
    (rows.groupBy("_id").agg(best, F.bool_and("late").alias("new"))
     .select("_id", *[f"best.{c}" for c in columns],
             F.when(F.col("new"), "inserted").when(F.col("best.late"), "updated").otherwise("kept").alias("change"))
     .write.mode("errorifexists").parquet(f"{path}/merged"))
    return spark.read.parquet(f"{path}/merged").select("_id", "title", "status", "price", "updated_at", "change")


#: Grids for the search of neighbours: each level halves the cells of the one before it.
GRID_LEVELS = 14


def _grid_cell(level: Column, max_m: float, place: Column) -> Column:
    return F.floor(place / (F.lit(1.001 * max_m) * F.pow(F.lit(0.5), level)))


def comparable_sales(spark: SparkSession, tables_dir: str, max_m: float = 5000.0, k: int = 5) -> DataFrame:
    """The ``k`` nearest sold listings of the same type, at most ``max_m`` away, for every listing on sale.

    Points are placed in space, where neither the poles nor the 180th meridian
    are special, in cubic cells of several sizes.  The smallest cell around a
    listing that holds ``k`` sold ones tells how far its ``k`` nearest can be at
    most.  Only sold listings that near are compared and sorted, from cells
    of about that size; without such a cell it is all within ``max_m``.
    """
    listings = with_point(current_listings(spark, tables_dir, ["status", "type", "price", "location"]))
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = listings.select("_id", "type", "status", "price", "lon", "lat",
                             (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
                             (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
                             (EARTH_RADIUS_M * F.sin(lat)).alias("z"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))).alias("level")
    cell = ["type", "level", "cx", "cy", "cz"]
    own_cell = [_grid_cell(F.col("level"), max_m, F.col(axis)).alias(f"c{axis}") for axis in "xyz"]
    # Of sold listings at one point only the k smallest ids can be among the nearest.
    same_point = Window.partitionBy("type", "lon", "lat").orderBy("_id")
    sold = (placed.where("status = 'SOLD'").withColumn("at", F.row_number().over(same_point)).where(F.col("at") <= k)
            .select("*", levels)
            .select("type", "level", *own_cell, F.col("_id").alias("sold_id"), F.col("price").alias("sold_price"),
                    F.col("lon").alias("sold_lon"), F.col("lat").alias("sold_lat")))
    full = sold.groupBy(*cell).count().where(F.col("count") >= k).drop("count")
    on_sale = placed.where("status = 'FOR_SALE'")
    finest = (on_sale.select("_id", "type", "x", "y", "z", levels).select("_id", "type", "level", *own_cell)
              .join(full, cell, "left_semi").groupBy("_id").agg(F.max("level").alias("level")))
    distance = haversine_m(F.col("sold_lon"), F.col("sold_lat"), F.col("lon"), F.col("lat"))
    by_distance = Window.partitionBy("_id").orderBy("distance_m")
    reach = (on_sale.join(finest, "_id").select("_id", "type", "level", "lon", "lat", *own_cell)
             .join(sold.drop("sold_id", "sold_price"), cell).select("_id", distance.alias("distance_m"))
             .withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k)
             .groupBy("_id").agg(F.max("distance_m").alias("reach")))
    # A little more than the reach, so that no rounding leaves out a listing on its edge.
    around = (on_sale.join(reach, "_id", "left")
              .withColumn("reach", F.least(F.coalesce("reach", F.lit(max_m)), F.lit(max_m)) * 1.000001 + 0.01)
              .withColumn("level", F.greatest(F.lit(0), F.least(F.lit(GRID_LEVELS), F.floor(
                  F.log2(F.lit(max_m) / (2 * F.col("reach"))))))))
    for axis in "xyz":
        first, last = [_grid_cell(F.col("level"), max_m, F.col(axis) + side * F.col("reach")) for side in (-1, 1)]
        around = around.withColumn(f"c{axis}", F.explode(F.sequence(first, last)))
    nearest = Window.partitionBy("_id").orderBy("distance_m", "sold_id")
    return (around.select("_id", *cell, "lon", "lat", "reach").join(sold, cell).withColumn("distance_m", distance)
            .where((F.col("distance_m") <= max_m) & (F.col("distance_m") <= F.col("reach")))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
            .select("_id", "place", "sold_id", "distance_m", "sold_price"))


def nearby_properties(spark: SparkSession, tables_dir: str, lon: float = -0.21,
                      lat: float = 5.58, max_m: float = 5000.0) -> DataFrame:
    """Current listings within ``max_m`` metres of (lon, lat), nearest first."""
    around = usable_point() & in_box(point_lon(), point_lat(), search_box(lon, lat, max_m))
    listings = current_listings(spark, tables_dir, ["title", "price", "address", "location"], around)
    near = radius_search(with_point(listings), lon, lat, max_m)
    return (near.select("_id", "title", "price", F.col("address.city").alias("city"), "distance_m")
            .orderBy("distance_m", "_id"))


def geo_distance(spark: SparkSession, tables_dir: str, lon: float = 179.9,
                 lat: float = -16.5) -> DataFrame:
    """Distance in metres from (lon, lat) to every current listing with a usable point."""
    listings = with_point(current_listings(spark, tables_dir, ["location"]))
    return add_distance(listings, lon, lat).select("_id", "distance_m")


def geo_cell_index(spark: SparkSession, tables_dir: str, cell_deg: float = 1.0,
                   out_dir: str | None = None) -> DataFrame:
    """Write current listings laid out by grid cell; returns the written rows."""
    listings = with_point(current_listings(spark, tables_dir, ["title", "price", "address", "location"]))
    path = out_dir or new_work_dir(spark, "geo_cell_index")
    write_cell_index(listings.select("_id", "lon", "lat", "title", "price",
                                     F.col("address.city").alias("city")), path, cell_deg)
    return spark.read.parquet(path).select("_id", "cell_lat", "cell_lon", "lon", "lat")


def nearby_from_index(spark: SparkSession, index_path: str, lon: float, lat: float,
                      max_m: float, cell_deg: float) -> DataFrame:
    """``nearby_properties`` answered from a cell index, reading only nearby cells."""
    near = cell_radius_search(spark.read.parquet(index_path), lon, lat, max_m, cell_deg)
    return (near.select("_id", "title", "price", "city", "distance_m")
            .orderBy("distance_m", "_id"))


def nearby_from_cell_index(spark: SparkSession, tables_dir: str, lon: float = -0.21,
                           lat: float = 5.58, max_m: float = 5000.0, cell_deg: float = 1.0,
                           index_dir: str | None = None) -> DataFrame:
    """Answer a radius search from the cell index in ``index_dir``, which is built first if it isn't there.

    The search lists and reads only the latitude bands the circle touches
    and skips row groups outside its cell range; it returns exactly what
    ``nearby_properties`` returns.
    """
    path = index_dir or new_work_dir(spark, "nearby_from_cell_index")
    if stored_table(spark, path) is None:
        geo_cell_index(spark, tables_dir, cell_deg, out_dir=path)
    return nearby_from_index(spark, path, lon, lat, max_m, cell_deg)


def text_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the term postings of current listings' titles and descriptions, ordered by term.

    Range partitioning on (term, _id) spreads a very common term over
    several files, and sorting by term within each file gives tight
    per-file and per-row-group term ranges, so a lookup of a few terms
    skips most of the data.
    """
    path = out_dir or new_work_dir(spark, "text_postings")
    (postings(current_listings(spark, tables_dir, ["title", "description"]), "_id", ["title", "description"])
     .repartitionByRange("term", "_id").sortWithinPartitions("term", "_id").write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def search_properties(spark: SparkSession, tables_dir: str, query: str = "garden modern",
                      index_dir: str | None = None) -> DataFrame:
    """Listings sharing a term with ``query``, most relevant (BM25) first.  Nothing is written.

    The stored indexes in ``index_dir`` answer if given (see ``search_stored_listings``).
    Without them the listings are read twice: once for how many hold each term
    of the query, and once for the scores, which each listing's row then holds
    all it needs for.
    """
    if index_dir:
        return ranked_search(spark, index_dir, query)
    listings = current_listings(spark, tables_dir, ["title", "description", "status"])
    terms = F.flatten(F.array(analyze(F.col("title")), analyze(F.col("description"))))
    return rank_rows(listings.select("_id", "title", "status", F.explode(F.array(terms)).alias("terms")), "terms",
                     analysed_query(spark, query)).select("_id", "title", "status", "score").orderBy(F.desc("score"),
                                                                                                     "_id")


#: (search_id, words, lon, lat, max_m): near the first city, anywhere, and across the 180th meridian.
SEARCHES = ((1, "garden modern", -0.21, 5.58, 5000.0), (2, "pool", None, None, None), (3, None, 179.97, -16.5, 20000.0))


def search_stored_listings(spark: SparkSession, tables_dir: str, searches: Sequence[tuple] = SEARCHES,
                           index_dir: str | None = None) -> DataFrame:
    """The current listings that meet each of many searches: ``search_id, _id, distance_m``.

    If ``index_dir`` holds indexes they answer alone: no listing is read and
    nothing is written.  Otherwise they are built there first.  Later versions of
    listings are added with ``trestle.operators.search_index.add_batch``.
    """
    path = index_dir or new_work_dir(spark, "search_stored_listings")
    if not batches(spark, path):
        add_batch(path, read_table(spark, tables_dir, "properties"))
    return search(spark, path, searches)


def porter_stem_search(spark: SparkSession, tables_dir: str, query: str = "garden modern",
                       work_dir: str | None = None) -> DataFrame:
    """Text search with full Porter stemming and a document-store style score.

    Title and description are indexed as separate fields with weight 1; each
    matching (field, term) contributes a score that decays with repeats and
    with field length, summed over query terms and fields.  Stop words are
    the standard English list.  The stemmed terms are written once and read
    back for the counts and the field lengths.
    """
    path = work_dir or new_work_dir(spark, "porter_stem_search")
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    listings = current_listings(spark, tables_dir, ["title", "description", "status"])
    listings.write.mode("errorifexists").parquet(f"{path}/listings")
    stored = spark.read.parquet(f"{path}/listings")
    terms = porter_field_terms(stored, "_id", "title", stop_words).unionByName(
        porter_field_terms(stored, "_id", "description", stop_words))
    terms.write.mode("errorifexists").parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    q = spark.createDataFrame([(query,)], "q string").withColumn("_id", F.lit("query"))
    wanted = porter_field_terms(q, "_id", "q", stop_words).select("term").distinct()
    scored = field_text_scores(terms, "_id", wanted)
    per_doc = scored.groupBy("_id").agg(F.sum("term_score").alias("score"))
    return (per_doc.join(stored.select("_id", "title", "status"), "_id")
            .select("_id", "title", "status", "score")
            .orderBy(F.desc("score"), "_id"))


def listing_filter(spark: SparkSession, tables_dir: str, status: str = "FOR_SALE",
                   type: str = "HOUSE", lo: float = 100000.0, hi: float = 500000.0) -> DataFrame:
    """Current listings of one status and type within a price range."""
    wanted = (F.col("status") == status) & (F.col("type") == type) & F.col("price").between(lo, hi)
    return current_listings(spark, tables_dir, ["title", "type", "status", "price"], wanted)


def city_filter(spark: SparkSession, tables_dir: str, city: str = "Varrow Bay") -> DataFrame:
    """Current listings whose ``address.city`` equals ``city`` exactly."""
    return current_listings(spark, tables_dir, ["title", "address"], F.col("address.city") == city).select(
        "_id", "title", F.col("address.city").alias("city"))


def listings_by_price_and_city(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               partitions: int | None = None) -> DataFrame:
    """Write current listings once for browsing: filters on price and on city both skip most files."""
    listings = current_listings(spark, tables_dir, ["title", "type", "status", "price", "address"])
    path = out_dir or new_work_dir(spark, "listings_by_price_and_city")
    columns = ["_id", "title", "type", "status", "price", F.col("address.city").alias("city")]
    write_interleaved(listings.select(*columns), path, ["price", "city"], "_id", partitions)
    return spark.read.parquet(path)


def property_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings as cards (id, title, price, address with only the city), written as JSON lines."""
    listings = current_listings(spark, tables_dir, ["title", "price", "address"])
    cards = listings.select("_id", "title", "price",
                            F.struct(F.col("address.city").alias("city")).alias("address"))
    path = out_dir or new_work_dir(spark, "property_cards")
    write_json_lines(cards, path)
    return read_json_lines(spark, path, cards.schema)


def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the default nearby search as JSON lines and return the rows read back."""
    rows = nearby_properties(spark, tables_dir)
    path = out_dir or new_work_dir(spark, "export_json")
    write_json_lines(rows, path)
    return read_json_lines(spark, path, rows.schema)


# SQL (DuckDB dialect) stating the same results over the raw tables.
_CURRENT = """
WITH cur AS (
  SELECT * FROM properties
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updated_at IS NOT NULL DESC,
                             updated_at DESC, created_at DESC, price DESC, title DESC,
                             status DESC, type DESC) = 1
), pts AS (
  SELECT *, location.coordinates[1] AS lon, location.coordinates[2] AS lat FROM cur
  WHERE location.type = 'Point' AND len(location.coordinates) = 2
    AND location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
    AND location.coordinates[1] BETWEEN -180 AND 180 AND location.coordinates[2] BETWEEN -90 AND 90
)
"""

_HAVERSINE = """2 * 6378100.0 * asin(sqrt(least(1.0,
    pow(sin(radians({lat} - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians({lat})) * pow(sin(radians({lon} - lon) / 2), 2))))"""

NEARBY_PROPERTIES_SQL = _CURRENT + f"""
SELECT _id, title, price, address.city AS city, d AS distance_m FROM (
  SELECT *, {_HAVERSINE.format(lon=-0.21, lat=5.58)} AS d FROM pts) WHERE d <= 5000
ORDER BY distance_m, _id
"""

GEO_DISTANCE_SQL = _CURRENT + f"""
SELECT _id, {_HAVERSINE.format(lon=179.9, lat=-16.5)} AS distance_m FROM pts
"""

LATEST_LISTINGS_SQL = _CURRENT + """
SELECT _id, title, status, price, updated_at FROM cur
"""

LISTING_FILTER_SQL = _CURRENT + """
SELECT _id, title, type, status, price FROM cur
WHERE status = 'FOR_SALE' AND type = 'HOUSE' AND price BETWEEN 100000 AND 500000
"""

CITY_FILTER_SQL = _CURRENT + """
SELECT _id, title, address.city AS city FROM cur WHERE address.city = 'Varrow Bay'
"""

GEO_CELL_INDEX_SQL = _CURRENT + """
SELECT _id, CAST(floor(lat / 1.0) AS INTEGER) AS cell_lat, CAST(floor(lon / 1.0) AS INTEGER) AS cell_lon,
       lon, lat FROM pts
"""

COLLECTION_SCAN_SQL = """
SELECT _id, address.city AS city, location.coordinates[1] AS lon, location.coordinates[2] AS lat,
       CAST(len(amenities) AS INTEGER) AS amenity_count
FROM properties
"""

EXPORT_JSON_SQL = NEARBY_PROPERTIES_SQL

LISTINGS_BY_PRICE_AND_CITY_SQL = _CURRENT + """
SELECT _id, title, type, status, price, address.city AS city FROM cur
"""

PROPERTY_CARDS_SQL = _CURRENT + """
SELECT _id, title, price, {'city': address.city} AS address FROM cur
"""

TEXT_POSTINGS_SQL = _CURRENT + r""",
toks AS (
  SELECT _id, unnest(regexp_extract_all(
           strip_accents(lower(coalesce(title, '') || ' ' || coalesce(description, ''))),
           '[\p{L}\p{N}]+')) AS w
  FROM cur),
kept AS (
  SELECT _id, w FROM toks WHERE w NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by',
    'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the',
    'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with')),
stemmed AS (
  SELECT _id, CASE
    WHEN suffix(w, 'ies') AND NOT suffix(w, 'eies') AND NOT suffix(w, 'aies') THEN w[1:-4] || 'y'
    WHEN suffix(w, 'es') AND NOT suffix(w, 'aes') AND NOT suffix(w, 'ees') AND NOT suffix(w, 'oes')
      THEN w[1:-2]
    WHEN suffix(w, 's') AND NOT suffix(w, 'us') AND NOT suffix(w, 'ss') THEN w[1:-2]
    ELSE w END AS term
  FROM kept),
terms AS (SELECT * FROM stemmed WHERE length(term) > 0),
lens AS (SELECT _id, count(*) AS doc_len FROM terms GROUP BY _id)
SELECT t._id, t.term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(l.doc_len) AS INTEGER) AS doc_len
FROM terms t JOIN lens l USING (_id) GROUP BY t._id, t.term
"""

SEARCH_PROPERTIES_SQL = TEXT_POSTINGS_SQL.replace(
    "SELECT t._id, t.term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(l.doc_len) AS INTEGER) AS doc_len\n"
    "FROM terms t JOIN lens l USING (_id) GROUP BY t._id, t.term\n",
    """, post AS (
  SELECT t._id, t.term, count(*) AS tf, any_value(l.doc_len) AS doc_len
  FROM terms t JOIN lens l USING (_id) GROUP BY t._id, t.term),
stats AS (SELECT count(*)::DOUBLE AS n, avg(doc_len) AS avg_len FROM lens),
q AS (SELECT DISTINCT unnest(['garden', 'modern']) AS term),
hits AS (SELECT p.* FROM post p JOIN q USING (term)),
dfs AS (SELECT term, count(*) AS df FROM hits GROUP BY term),
scores AS (
  SELECT h._id, sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5))
                    * h.tf * 2.2 / (h.tf + 1.2 * (0.25 + 0.75 * h.doc_len / s.avg_len))) AS score
  FROM hits h JOIN dfs d USING (term), stats s GROUP BY h._id)
SELECT c._id, c.title, c.status, s.score FROM scores s JOIN cur c USING (_id)
ORDER BY s.score DESC, c._id
""")

SEARCH_STORED_LISTINGS_SQL = TEXT_POSTINGS_SQL[:TEXT_POSTINGS_SQL.index("SELECT t._id")] + f""",
searches(search_id, words, to_lon, to_lat, max_m) AS (
  VALUES (1, ['garden', 'modern'], -0.21, 5.58, 5000), (2, ['pool'], NULL, NULL, NULL), (3, NULL, 179.97, -16.5, 20000)),
pairs AS (
  SELECT search_id, words, max_m, _id, CASE WHEN max_m IS NOT NULL THEN {_HAVERSINE.format(lon="to_lon", lat="to_lat")} END AS distance_m
  FROM searches, (SELECT cur._id, pts.lon, pts.lat FROM cur LEFT JOIN pts USING (_id)))
SELECT search_id, _id, distance_m FROM pairs
WHERE (words IS NULL OR _id IN (SELECT t._id FROM terms t WHERE list_contains(words, t.term)))
  AND (max_m IS NULL OR distance_m <= max_m)
"""

MERGE_LISTING_BATCH_SQL = _CURRENT + """
SELECT _id, title, status, price, updated_at,
       CASE WHEN _id NOT IN (SELECT _id FROM properties
                             WHERE coalesce(updated_at, created_at) < TIMESTAMPTZ '2025-07-01 00:00:00+00') THEN 'inserted'
            WHEN coalesce(updated_at, created_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'updated'
            ELSE 'kept' END AS change
FROM cur
"""

COMPARABLE_SALES_SQL = _CURRENT + """
SELECT _id, CAST(place AS INTEGER) AS place, sold_id, distance_m, sold_price FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY distance_m, sold_id) AS place FROM (
    SELECT a._id, b._id AS sold_id, b.price AS sold_price, 2 * 6378100.0 * asin(sqrt(least(1.0,
             pow(sin(radians(a.lat - b.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_m
    FROM pts a JOIN pts b ON a.type = b.type AND a.status = 'FOR_SALE' AND b.status = 'SOLD')
  WHERE distance_m <= 5000)
WHERE place <= 5
"""
