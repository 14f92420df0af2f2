"""Responses to prices, events and advertising: hand-made cases and direct refits.

All order lines here are made up for the tests.
"""

import datetime
import math

import numpy as np
import pytest

from mixmodel import config
from mixmodel.operators import response
from mixmodel.plans import response as jobs
from mixmodel.plans.study import Study


def test_elasticity_of_few_weeks_and_prices(spark):
    sales = {"falls": [(1, 10.0, 8), (2, 20.0, 4), (3, 40.0, 2)], "one week": [(1, 10.0, 3)],
             "two weeks": [(1, 10.0, 3), (2, 20.0, 6)], "one price": [(1, 10.0, 3), (2, 10.0, 5), (3, 10.0, 1)],
             "equal units": [(1, 10.0, 3), (2, 20.0, 3), (3, 15.0, 3)], "free": [(1, 0.0, 3), (2, 20.0, 3)]}
    rows = [("A", p, w, price * units, units) for p, weeks in sales.items() for w, price, units in weeks]
    rows += [("A", "falls", 1, 0.0, 0)]
    lines = spark.createDataFrame(rows, "sub_category string, fsn_id string, week int, gmv double, units long")
    found = {r.fsn_id: r for r in response.product_price_elasticity(lines).collect()}
    assert found["falls"].elasticity == pytest.approx(-1)
    assert found["falls"].std_error == pytest.approx(0, abs=1e-6) and found["falls"].r2 == pytest.approx(1)
    assert (found["one week"].weeks, found["one week"].elasticity) == (1, None)
    two = found["two weeks"]
    assert two.elasticity == pytest.approx(1) and two.std_error is None and two.r2 == pytest.approx(1)
    assert found["one price"][2:] == (3, None, None, None)
    assert found["equal units"][2:] == (3, 0.0, 0.0, None)
    assert found["free"][2:] == (1, None, None, None)


def test_overlapping_events_share_days_and_no_baseline(spark):
    day = lambda n: datetime.date(2015, 8, 1) + datetime.timedelta(days=n)
    events = spark.createDataFrame(
        [("one", day(0)), ("one", day(1)), ("two", day(1)), ("old", datetime.date(2014, 1, 1))],
        "event_name string, sale_date date")
    rows = [("A", datetime.datetime.combine(day(n), datetime.time(9)), g, off)
            for n, g, off in [(0, 10.0, 0.1), (1, 30.0, 0.3), (2, 4.0, 0.2), (-3, 8.0, 0.4), (40, 99.0, 0.0)]]
    lines = spark.createDataFrame(rows, "sub_category string, order_ts timestamp, gmv double, promotion_off double")
    found = {(r.event_name, r.sub_category): r for r in response.sale_event_lift(lines, events, ("A", "B"), 3).collect()}
    assert set(found) == {(e, s) for e in ("one", "two") for s in "AB"}
    one, two = found["one", "A"], found["two", "A"]
    assert (one.event_days, one.baseline_days, one.event_daily_gmv) == (2, 6, 20.0)
    assert one.baseline_daily_gmv == pytest.approx(2) and one.lift == pytest.approx(10)
    # The day before the second event belongs to the first, so it is no ordinary day.
    assert (two.event_days, two.baseline_days, two.event_daily_gmv) == (1, 5, 30.0)
    assert one.event_discount == pytest.approx(0.2) and one.baseline_discount == pytest.approx(0.3)
    empty = found["two", "B"]
    assert (empty.event_daily_gmv, empty.lift, empty.event_discount) == (0.0, None, None)


def test_effects_add_up_and_new_products_are_mix(spark):
    rows = [("A", "p", 2015, 12, 100.0, 10, 12.0), ("A", "p", 2016, 1, 180.0, 20, 11.0),
            ("A", "new", 2016, 1, 50.0, 1, 60.0), ("A", "p", 2016, 3, 5.0, 1, 9.0)]
    lines = spark.createDataFrame(
        rows, "sub_category string, fsn_id string, year int, month int, gmv double, units long, product_mrp double")
    (r,) = response.price_volume_mix(lines).collect()
    assert (r.year, r.month, r.gmv_change) == (2016, 1, 130.0)
    assert r.volume_effect == pytest.approx(110) and r.list_price_effect == pytest.approx(-20)
    assert r.discount_effect == pytest.approx(0) and r.mix_effect == pytest.approx(40)


def test_carry_over_fits_equal_direct_refits(spark, data_dir):
    panel = [r.asDict() for r in Study(spark, data_dir).panel.collect()]
    found = {}
    for r in jobs.carry_over_search(spark, data_dir).collect():
        found.setdefault(r.sub_category, {})[r.rate_pct] = r
    assert set(found) == {r["sub_category"] for r in panel}
    for segment, fits in found.items():
        weeks = sorted((r for r in panel if r["sub_category"] == segment), key=lambda r: r["week"])
        y = np.array([r["gmv"] for r in weeks])
        want = {}
        for rate in range(0, 100, 10):
            stock, rows = np.zeros(len(config.CHANNELS)), []
            for r in weeks:
                stock = np.array([r[c] or 0.0 for c in config.CHANNELS]) + rate / 100 * stock
                rows.append(stock)
            x = np.array(rows)
            x = x[:, x.std(axis=0) > 0]
            a = np.column_stack([np.ones(len(y)), (x - x.mean(axis=0)) / x.std(axis=0)])
            rest = y - a @ np.linalg.lstsq(a, y, rcond=1e-9)[0]
            want[rate] = 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))
            assert fits[rate].n == len(y) and fits[rate].r2 == pytest.approx(want[rate], abs=1e-7)
        best = min(k for k, v in want.items() if v >= max(want.values()) - 1e-9)
        assert [k for k, r in fits.items() if r.is_best] == [best]


def test_carry_over_of_constant_revenue(spark):
    rows = [("A", w, 5.1, float(w % 3), 2.0) for w in range(9)] + [("B", 1, 3.0, 1.0, None)]
    panel = spark.createDataFrame(rows, "sub_category string, week int, gmv double, tv double, sem double")
    found = response.carry_over_search(panel, ["sub_category"], channels=("tv", "sem"), rates=(0, 50)).collect()
    assert len(found) == 4 and all(r.r2 is None and not r.is_best for r in found)
    assert math.isclose(sum(r.n for r in found), 20)
