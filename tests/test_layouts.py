import glob

import pyarrow.parquet as pq

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import real_estate as E


def ranges(folder, column):
    """Least and greatest value of a column in each file, as its footer says."""
    found = []
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.read_metadata(path)
        at = meta.schema.to_arrow_schema().get_field_index(column)
        stats = [meta.row_group(k).column(at).statistics for k in range(meta.num_row_groups)]
        found += [(min(s.min for s in stats), max(s.max for s in stats))] if stats else []
    return found


def test_one_copy_skips_files_for_price_and_for_city(spark, sf, tmp_path):
    written = E.listings_by_price_and_city(spark, sf, str(tmp_path / "browse"), partitions=16)
    assert_same_rows(written, duck_rows(E.LISTINGS_BY_PRICE_AND_CITY_SQL, sf))
    prices, cities = ranges(tmp_path / "browse", "price"), ranges(tmp_path / "browse", "city")
    assert len(prices) >= 12
    low, city = written.approxQuantile("price", [0.1], 0)[0], "Varrow Bay"
    assert sum(a <= low for a, _ in prices) <= len(prices) / 2
    assert sum(a <= city <= b for a, b in cities) <= len(cities) * 0.7
