"""Read-query parameters: type names, ranges, missing stores, order."""

import pytest

from keyledger.plans import order_queries as oq
from tests.conftest import data

BASE = data("odd")


@pytest.fixture(scope="module")
def tables(spark):
    return oq.totals_table(spark, BASE).cache(), oq.window_count_table(spark, BASE).cache()


def test_unknown_type_is_an_error(tables):
    totals, windows = tables
    for fn in (oq.count_by_type, oq.revenue_by_type):
        with pytest.raises(ValueError):
            fn(totals, "catering_orders")
    with pytest.raises(ValueError):
        oq.window_count_by_type(windows, "GENERAL")


def test_missing_store_gives_no_row(tables):
    totals, _ = tables
    assert oq.count_by_location(totals, "general_orders", "no-such-store").count() == 0
    assert oq.count_by_location(totals, "general_orders", " LOC-00042").count() == 0


def test_range_bounds(tables):
    _, windows = tables
    everything = oq.window_count_all(windows).count()
    assert oq.window_count_range(windows, None, "2026-03-04T00:00:00").count() == everything
    assert oq.window_count_range(windows, "2026-03-05T00:00:00",
                                 "2026-03-04T00:00:00").count() == 0
    day = oq.window_count_range(windows, "2026-03-04T00:00:00", "2026-03-04T23:59:00")
    assert all(r.start_window.day == 4 for r in day.collect())


def test_types_are_listed_not_summed(tables):
    totals, _ = tables
    rows = oq.count_all(totals).collect()
    assert len(rows) == totals.count()
    assert {r.order_type for r in rows} <= {"GENERAL", "RESTAURANT"}


def test_backward_positions_are_dense_and_ordered(tables):
    _, windows = tables
    rows = oq.window_backward(windows).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.start_window, r.location_id, r.order_type) for r in rows]
    assert keys == sorted(keys, reverse=True)
