import math

import pytest

from tests.oracle import assert_same_rows, duck_rows
from trestle.functions.geo import EARTH_RADIUS_M
from trestle.functions.porter import porter_stem
from trestle.plans import real_estate as E
from trestle.sources.catalog import PROPERTIES_SCHEMA
from trestle.sources.readers import collection_scan


@pytest.mark.parametrize("fn,sql,ordered", [
    (E.nearby_properties, E.NEARBY_PROPERTIES_SQL, True),
    (E.geo_distance, E.GEO_DISTANCE_SQL, False),
    (E.latest_listings, E.LATEST_LISTINGS_SQL, False),
    (E.listing_filter, E.LISTING_FILTER_SQL, False),
    (E.city_filter, E.CITY_FILTER_SQL, False),
    (E.geo_cell_index, E.GEO_CELL_INDEX_SQL, False),
    (E.property_cards, E.PROPERTY_CARDS_SQL, False),
    (E.export_json, E.EXPORT_JSON_SQL, False),
    (collection_scan, E.COLLECTION_SCAN_SQL, False),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, request, which, fn, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(fn(spark, tables), duck_rows(sql, tables), ordered=ordered)


def _listing(_id, lon, lat, title="t", desc=None, updated=None, price=1.0, ptype="Point", coords=None):
    import datetime as dt
    coords = coords if coords is not None else [float(lon), float(lat)]
    return (_id, title, desc, "HOUSE", "FOR_SALE", None, None, None, price, None, None,
            ("s", "c", "st", None, "x"), (ptype, coords), "a" * 24,
            dt.datetime(2024, 1, 1), updated)


def _write(spark, path, rows):
    spark.createDataFrame(rows, PROPERTIES_SCHEMA).write.parquet(f"{path}/properties.parquet")


def test_radius_across_antimeridian_and_pole(spark, tmp_tables):
    rows = [
        _listing("a", 179.99, 0.0), _listing("b", -179.99, 0.0), _listing("c", 0.0, 89.99),
        _listing("d", 180.0, 89.999), _listing("e", 10.0, 10.0),
        _listing("bad1", 0, 0, coords=[1.0]), _listing("bad2", 0, 0, coords=[1.0, 91.5]),
        _listing("bad3", 0, 0, ptype="point"), _listing("bad4", 0, 0, coords=[1.0, 2.0, 3.0]),
    ]
    _write(spark, tmp_tables, rows)
    got = {r._id for r in E.nearby_properties(spark, tmp_tables, 180.0, 0.0, 5000).collect()}
    assert got == {"a", "b"}
    polar = {r._id for r in E.nearby_properties(spark, tmp_tables, -90.0, 90.0, 5000).collect()}
    assert polar == {"c", "d"}
    everything = E.geo_distance(spark, tmp_tables, 0.0, 0.0).collect()
    assert {r._id for r in everything} == {"a", "b", "c", "d", "e"}
    assert all(0 <= r.distance_m <= math.pi * EARTH_RADIUS_M for r in everything)


def test_larger_radius_never_drops_a_row(spark, sf):
    small = {r._id for r in E.nearby_properties(spark, sf, -0.21, 5.58, 2000).collect()}
    large = {r._id for r in E.nearby_properties(spark, sf, -0.21, 5.58, 8000).collect()}
    assert small <= large and len(large) > len(small)


def test_cell_index_search_equals_full_search(spark, sf, tmp_path):
    path = str(tmp_path / "cells")
    E.geo_cell_index(spark, sf, cell_deg=1.0, out_dir=path).count()
    for lon, lat, r in [(-0.21, 5.58, 5000), (-0.21, 5.58, 150000), (179.9, -16.5, 300000)]:
        want = [tuple(x) for x in E.nearby_properties(spark, sf, lon, lat, r).collect()]
        got = [tuple(x) for x in E.nearby_from_index(spark, path, lon, lat, r, 1.0).collect()]
        assert got == want


def test_cell_index_prunes_partitions(spark, sf, tmp_path):
    path = str(tmp_path / "cells")
    E.geo_cell_index(spark, sf, cell_deg=1.0, out_dir=path).count()
    plan = E.nearby_from_index(spark, path, -0.21, 5.58, 5000, 1.0)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cell_lat" in plan


def test_text_analysis_folds_accents_plurals_and_stop_words(spark, tmp_tables):
    rows = [_listing("g1", 0, 0, title="GARDENS", desc="the big house"),
            _listing("g2", 0, 0, title="Gardén view", desc=None),
            _listing("g3", 0, 0, title="The and of", desc="amenities only"),
            _listing("g4", 0, 0, title="Parties", desc="boxes buses glass")]
    _write(spark, tmp_tables, rows)
    got = {r._id for r in E.search_properties(spark, tmp_tables, "garden").collect()}
    assert got == {"g1", "g2"}
    assert E.search_properties(spark, tmp_tables, "the and").count() == 0
    post = {(r._id, r.term): (r.tf, r.doc_len)
            for r in E.text_postings(spark, tmp_tables, str(tmp_tables) + "/post").collect()}
    assert post[("g1", "garden")] == (1, 3)
    assert ("g4", "party") in post and ("g4", "boxe") in post and ("g4", "buse") in post
    assert ("g4", "glass") in post
    assert not any(k[0] == "g3" and k[1] in ("the", "and", "of") for k in post)


def test_bm25_matches_brute_force(spark, tmp_tables):
    texts = {"d1": "garden garden modern", "d2": "modern kitchen", "d3": "quiet road",
             "d4": "garden"}
    _write(spark, tmp_tables, [_listing(k, 0, 0, title=v) for k, v in texts.items()])
    got = {r._id: r.score for r in E.search_properties(spark, tmp_tables, "garden modern").collect()}
    docs = {k: v.split() for k, v in texts.items()}
    n, avg = len(docs), sum(len(v) for v in docs.values()) / len(docs)
    want = {}
    for k, words in docs.items():
        s = 0.0
        for t in ("garden", "modern"):
            tf = words.count(t)
            if tf:
                df = sum(t in w for w in docs.values())
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / avg))
        if s:
            want[k] = s
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_porter_search_brute_force(spark, tmp_tables):
    texts = {"p1": ("Gardening house", "modern gardens and modernity"),
             "p2": ("Flat", "nothing here"), "p3": ("Modern", None)}
    _write(spark, tmp_tables, [_listing(k, 0, 0, title=t, desc=d) for k, (t, d) in texts.items()])
    got = {r._id: r.score for r in E.porter_stem_search(spark, tmp_tables, "gardens modern").collect()}
    from pyspark.ml.feature import StopWordsRemover
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    q = {porter_stem(w) for w in ["gardens", "modern"]}
    want = {}
    for k, fields in texts.items():
        s = 0.0
        for f in fields:
            if not f:
                continue
            terms = [porter_stem(w) for w in f.lower().split() if w not in stops]
            for t in set(terms) & q:
                c = terms.count(t)
                s += (2 - 2 ** (1 - c)) * (0.5 * c / len(terms) + 0.5)
        if s:
            want[k] = s
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_latest_listing_merge_is_order_free(spark, sf):
    from trestle.operators.dedup import latest_versions
    from trestle.sources.readers import read_table
    props = read_table(spark, sf, "properties").select("_id", "title", "status", "price",
                                                      "updated_at", "created_at", "type")
    cols = ["title", "status", "price", "updated_at", "created_at", "type"]
    first, second = props.randomSplit([0.5, 0.5], seed=7)
    once = latest_versions(props, "_id", cols)
    merged = E.merge_listing_versions(latest_versions(first, "_id", cols), second)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, merged.collect()))


def test_stored_listings_merge_later_batch(spark, sf, tmp_path):
    from pyspark.sql import functions as F
    from trestle.sources.readers import read_table
    props = read_table(spark, sf, "properties").select("_id", "title", "status", "price",
                                                      "updated_at", "created_at", "type")
    cut = F.coalesce(F.col("updated_at"), F.col("created_at")) < F.lit("2025-01-01").cast("timestamp")
    early, late = props.where(cut), props.where(~cut)
    first = str(tmp_path / "v1")
    from trestle.operators.dedup import latest_versions
    cols = ["title", "status", "price", "updated_at", "created_at", "type"]
    latest_versions(early, "_id", cols).write.parquet(first)
    merged = E.merge_into_listings(spark, first, late, str(tmp_path / "v2"))
    once = latest_versions(props, "_id", cols)
    assert sorted(map(tuple, merged.select("_id", *cols).collect())) == sorted(map(tuple, once.collect()))
