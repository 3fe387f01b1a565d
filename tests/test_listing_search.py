import os

import pytest

from tests.oracle import assert_same_rows, duck_rows
from trestle.plans import real_estate as E

SEARCHES = [*E.SEARCHES, (4, None, None, None, None), (5, "the", None, None, None), (6, "", 0.0, 0.0, 1e8),
            (7, None, 0.0, 89.9, 3e6), (8, "GÁRDENS", -0.2, 5.6, 2e7), (9, None, 12.0, -3.0, -1.0), (10, None, 0.0, 0.0, 3e7)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_searches_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(E.search_stored_listings(spark, tables), duck_rows(E.SEARCH_STORED_LISTINGS_SQL, tables))


def test_nearby_search_uses_a_stored_cell_index(spark, odd, tmp_path):
    first = rows_of(E.nearby_from_cell_index(spark, odd, index_dir=str(tmp_path / "cells")))
    assert rows_of(E.nearby_from_cell_index(spark, "/no/tables", index_dir=str(tmp_path / "cells"))) == first
