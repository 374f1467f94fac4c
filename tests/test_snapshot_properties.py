"""Snapshots at many cutoffs equal daily demand computed separately at each cutoff."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandlab.operators import demand

START = dt.datetime(2018, 1, 1)

# Made-up sales: a product, a purchase time (often exactly at midnight) and a price (sometimes null or NaN).
SALE = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(0, 20),
    st.sampled_from([0, 0, 0, 1, 3600, 86399, 43200]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(1, 100, allow_nan=False)),
)


def norm(rows):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SALE, min_size=1, max_size=60), st.integers(0, 15), st.integers(1, 4))
def test_snapshots_equal_separate_cutoffs(spark, sales, start_offset, weeks):
    rows = [(f"o{i}", 1, p, "s", price, START + dt.timedelta(days=d, seconds=s))
            for i, (p, d, s, price) in enumerate(sales)]
    lines = spark.createDataFrame(rows, "order_id string, order_item_id bigint, product_id string, "
                                        "seller_id string, price double, purchase_ts timestamp_ntz")
    cutoffs = demand.weekly_cutoffs(START.date() + dt.timedelta(days=start_offset), weeks)
    snap = demand.demand_snapshots(lines, cutoffs).collect()
    for c in cutoffs:
        got = [(r["product_id"], r["sale_date"], r["price"], r["demand"]) for r in snap if r["train_date"] == c]
        want = [tuple(r) for r in demand.daily_demand_at(lines, c).collect()]
        assert norm(got) == norm(want), c
