"""Hand-made inputs with known answers: cleaning rules, week numbers, tag
boundaries, the lag and moving-average series, and a small regression."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions.distributions import f_upper_p, t_quantile, t_two_sided_p
from mixmodel.operators import (cleaning, design, explore, panel, profile, regression, timeseries,
                                trends)
from mixmodel.sources import schemas, sheets


def _line(**kw):
    base = dict(fsn_id="F", order_date="2015-08-01 10:00:00", year=2015, month=8, order_id=1,
                order_item_id=1, gmv=80.0, units=1, deliverybdays="\\N", deliverycdays="\\N",
                payment_type="COD", sla=3, cust_id="1", pincode="2", super_category="CE",
                category="C", sub_category="HomeAudio", vertical="V", product_mrp=100.0,
                product_procurement_sla=2)
    base.update(kw)
    return tuple(base[f.name] for f in schemas.ORDER_LINES.fields)


def test_cleaning_rules(spark):
    rows = [
        _line(order_item_id=1, product_mrp=100.0, units=2, gmv=200.0),
        _line(order_item_id=2, product_mrp=100.0, units=2, gmv=201.0),
        _line(order_item_id=3, product_mrp=0.0, units=1, gmv=0.0),
        _line(order_item_id=4, gmv=None),
        _line(order_item_id=5, gmv=0.0),
        _line(order_item_id=6, cust_id=None),
        _line(order_item_id=7, product_procurement_sla=-1),
        _line(order_item_id=8, order_date="2015-02-30 11:00:00"),
        _line(order_item_id=9, payment_type=" COD"),
        _line(order_item_id=10, year=2016, month=7),
        _line(order_item_id=11, sub_category="homeaudio"),
    ]
    lines = spark.createDataFrame(rows, schemas.ORDER_LINES)
    calendar = spark.createDataFrame([(dt.date(2015, 8, 1),)], "sale_date date")
    out = {r.order_item_id: r for r in cleaning.clean_order_lines(lines, calendar).collect()}
    assert sorted(out) == [1, 5, 6, 7, 9]
    assert out[1].promotion_off == 0.0
    assert out[5].promotion_off == 1.0
    assert out[6].promotion_off == pytest.approx(0.2)
    assert out[7].product_procurement_sla == 0
    assert out[1].is_cod == 1 and out[9].is_cod == 0
    assert all(r.special_sale == 1 for r in out.values())


def test_lines_without_units_do_not_lower_mean_prices(spark):
    rows = [_line(order_item_id=1, gmv=80.0), _line(order_item_id=2, gmv=60.0),
            _line(order_item_id=3, gmv=0.0, units=0),
            _line(order_item_id=4, gmv=0.0, units=0, order_date="2015-08-20 10:00:00")]
    calendar = spark.createDataFrame([], "sale_date date")
    clean = cleaning.clean_order_lines(spark.createDataFrame(rows, schemas.ORDER_LINES), calendar)
    products = spark.createDataFrame([("V", 10)], "vertical string, frequency long")
    tagged = panel.tag_rollup(panel.rollup_lines(clean), products)
    nps = spark.createDataFrame([(2015, 8, 50.0)], "year int, month int, nps double")
    media = nps.select("year", "month", *[F.lit(1.0).alias(c) for c in config.CHANNELS])
    first, last = panel.weekly_panel(tagged, nps, media).orderBy("week").collect()
    assert (first.list_price, first.promotion_off) == (70.0, pytest.approx(0.3))
    assert (first.product_mrp, last.product_mrp) == (100.0, 100.0)
    assert last.list_price is None and last.promotion_off is None
    for job in (explore.avg_discount_by_week, explore.discount_vs_revenue):
        assert [r.promotion_off for r in job(tagged).orderBy("week").collect()] == [pytest.approx(0.3), None]


def test_continuous_week(spark):
    days = ["2015-07-01", "2015-07-02", "2015-10-15", "2015-10-21", "2015-12-30", "2015-12-31",
            "2016-01-01", "2016-06-30"]
    df = spark.createDataFrame([(d + " 12:00:00",) for d in days], "s string")
    from mixmodel.functions.dates import continuous_week, parse_order_time
    weeks = [r[0] for r in df.select(continuous_week(parse_order_time("s"))).collect()]
    assert weeks == [1, 2, 17, 17, 27, 28, 29, 54]


def test_parse_order_time_is_strict(spark):
    from mixmodel.functions.dates import parse_order_time
    texts = ["2015-07-01 10:00:00", "2015-02-30 11:00:00", "2016-13-01 00:00:00",
             "31/12/2015 10:11", "NA", "", None, "2015-7-1 1:2:3", "2015-07-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_order_time("s")).collect()]
    assert got[0] == dt.datetime(2015, 7, 1, 10, 0, 0)
    assert all(v is None for v in got[1:])


def test_product_tag_boundaries(spark):
    avg = spark.createDataFrame(
        [("a", 4999.0), ("b", 4999.0), ("c", 4999.0), ("d", 5000.0), ("e", 20000.0),
         ("f", 20001.0)], "vertical string, avg_mrp double")
    prod = spark.createDataFrame(
        [("a", 5001), ("b", 4999), ("c", 5000), ("d", 9000), ("e", 10), ("f", 10)],
        "vertical string, frequency bigint")
    tags = {r.vertical: r for r in panel.product_tags(avg, prod).collect()}
    tier = {v: [n for n in ("premium_product", "mass_product", "aspiring_product") if r[n]]
            for v, r in tags.items()}
    bands = {v: [n for n in config.TAG_COLUMNS[3:] if r[n]] for v, r in tags.items()}
    assert tier == {"a": ["mass_product"], "b": ["aspiring_product"], "c": [], "d": [],
                    "e": ["premium_product"], "f": ["premium_product"]}
    assert bands == {"a": ["product_under_5000"], "b": ["product_under_5000"],
                     "c": ["product_under_5000"], "d": ["product_btwn_5000_10000"], "e": [],
                     "f": ["product_above_20000"]}


def _series(spark, values, segment="s"):
    rows = [(segment, i + 1, float(v), float(v), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sub_category string, week int, gmv double, "
                                       "list_price double, promotion_off double")


def test_series_lags_and_fills(spark):
    x = [10, 20, 30, 40, 50, 60, 70, 80]
    df = _series(spark, x).withColumn("tv", F.col("gmv"))
    ad = timeseries.adstock(df, channels=("tv",)).orderBy("week")
    assert [r.tv_adstock for r in ad.collect()] == pytest.approx(
        [10, 25, 42.5, 61.25, 80.625, 100.3125, 120.15625, 140.078125])
    filled = timeseries.filled_lag_inputs(df).orderBy("week").collect()
    assert [r.gmv_lag1 for r in filled] == pytest.approx([15, 10, 20, 30, 40, 50, 60, 70])
    assert [r.ma_2 for r in filled] == pytest.approx([20, 15, 25, 35, 45, 55, 65, 75])
    assert [r.ma_3 for r in filled] == pytest.approx([25, 30, 20, 30, 40, 50, 60, 70])
    assert [r.ma_4 for r in filled] == pytest.approx([30, 35, 40, 25, 35, 45, 55, 65])


def _brute_fill(values, radius):
    """Direct statement of the fill rule, for comparison."""
    known = [(i, v) for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        if len(known) < 2:
            out.append(None)
            continue
        r = radius
        while sum(1 for j, _ in known if abs(j - i) <= r) < 2:
            r += 1
        inside = [w for j, w in known if abs(j - i) <= r]
        out.append(sum(inside) / len(inside))
    return out


@pytest.mark.parametrize("pattern,radius", [
    ([None, 10, 20, 30], 1),
    ([None, None, 20, 30, 40], 3),
    ([None, None, None, None, None, 5, None, None, None, 9, None], 1),
    ([1, None, None, None, None, None, None, 2], 2),
    ([None, 4, None, None, None, None, None, None, 8, None, None], 1),
    ([None, None, 7], 1),
    ([None, None, None], 2),
])
def test_fill_matches_direct_rule(spark, pattern, radius):
    rows = [("s", i + 1, None if v is None else float(v)) for i, v in enumerate(pattern)]
    df = spark.createDataFrame(rows, "sub_category string, week int, x double")
    got = [r.x for r in timeseries.impute_moving_average(df, {"x": radius}).orderBy("week")
           .collect()]
    want = _brute_fill(pattern, radius)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None and b is None) or a == pytest.approx(b)


def test_rolling_mean_nulls(spark):
    df = _series(spark, [10, 20, 30, 40])
    out = timeseries.rolling_mean(df).orderBy("week").collect()
    assert [r.ma_2 for r in out] == [None, 15, 25, 35]


REG = {
    "x1": [1, 2, 3, 4, 5, 6, 7, 8],
    "x2": [2, 1, 4, 3, 7, 5, 8, 6],
    "x3": [1, 0, 0, 1, 1, 0, 0, 1],
    "y": [10, 7, 20, 18, 31, 29, 39, 35],
}


def _reg_frame(spark, with_x4=False):
    rows = []
    for i in range(8):
        row = ["s", i + 1, float(REG["y"][i]), float(REG["x1"][i]), float(REG["x2"][i]),
               float(REG["x3"][i])]
        if with_x4:
            row.append(float(REG["x1"][i] + REG["x2"][i]))
        rows.append(tuple(row))
    cols = "sub_category string, week int, y double, x1 double, x2 double, x3 double"
    return spark.createDataFrame(rows, cols + (", x4 double" if with_x4 else ""))


@pytest.mark.parametrize("t,df,p", [
    (6.02614, 37, 5.79e-07), (12.58319, 37, 6.17e-15), (6.72230, 37, 6.66e-08),
    (3.18504, 36, 0.00299), (10.29175, 39, 1.13e-12), (9.61636, 35, 2.3e-11),
])
def test_p_values_match_published_output(t, df, p):
    got = t_two_sided_p(t, df)
    digits = len(f"{p:e}".split("e")[0].replace(".", "").rstrip("0"))
    assert float(f"{got:.{digits - 1}e}") == pytest.approx(p, rel=1e-9)


def test_f_tail():
    # F(1, df) equals t^2 with df degrees of freedom.
    assert f_upper_p(3.0 ** 2, 1, 12) == pytest.approx(t_two_sided_p(3.0, 12), rel=1e-10)
    assert math.isclose(f_upper_p(0.0, 3, 10), 1.0)


def test_split_sizes_and_partition_invariance(spark):
    rows = [(s, w) for s in ("a", "b", "c") for w in range(1, (10 if s == "a" else 54) + 1)]
    df = spark.createDataFrame(rows, "sub_category string, week int")
    one = design.train_sample(df)
    many = design.train_sample(df.repartition(7))
    counts = {r.sub_category: r.n for r in one.filter("is_train").groupBy("sub_category")
              .agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 8, "b": 43, "c": 43}
    assert sorted(one.collect()) == sorted(many.collect())
    folds = design.assign_folds(df)
    sizes = [r.n for r in folds.filter("sub_category = 'b'").groupBy("fold")
             .agg(F.count("*").alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 54


def test_month_labels(spark):
    df = spark.createDataFrame(
        [(1, "Title", *[None] * 3), (2, "Month", "July'15", "Sept'15", "bad"),
         (3, "NPS", "50.5", "x", "1")],
        "row_no int, c1 string, c2 string, c3 string, c4 string")
    got = sorted(tuple(r) for r in sheets.nps_monthly(df).collect())
    assert got == [(2015, 7, 50.5), (2015, 9, None)]


@pytest.mark.parametrize("df,q", [
    (1, 12.706204736174698), (2, 4.302652729911275), (10, 2.228138851986274),
    (30, 2.042272456301238),
])
def test_t_quantile(df, q):
    assert t_quantile(0.975, df) == pytest.approx(q, rel=1e-9)
    assert t_two_sided_p(t_quantile(0.975, df), df) == pytest.approx(0.05, rel=1e-9)
    assert t_quantile(0.5, df) is None and t_quantile(0.975, 0) is None


def _band_frame(spark):
    # Made-up weekly panel: two segments; in "b" the tv spend is constant and
    # digital has only two weeks with spend; a week without revenue is skipped.
    rows = []
    tv = [1.0, 2.0, 4.0, 3.0, 6.0, 5.0]
    gmv = [10.0, 13.0, 22.0, 16.0, 35.0, 24.0]
    for w in range(6):
        rows.append(("a", w + 1, gmv[w], tv[w], tv[w] * 0.5 + (w % 2)))
    for w in range(5):
        rows.append(("b", w + 1, None if w == 4 else 5.0 + w, 7.0, 3.0 if w < 2 else None))
    return spark.createDataFrame(
        rows, "sub_category string, week int, gmv double, tv double, digital double")


def test_channel_trend_band_matches_direct_formula(spark):
    got = {(r.sub_category, r.channel, r.week): r for r in trends.channel_trend_band(
        _band_frame(spark), ["sub_category"], ["tv", "digital"]).collect()}
    panel_rows = _band_frame(spark).collect()
    want_keys = set()
    for seg in ("a", "b"):
        for ch in ("tv", "digital"):
            pts = [(r.week, r[ch], r.gmv) for r in panel_rows
                   if r.sub_category == seg and r[ch] is not None and r.gmv is not None]
            want_keys |= {(seg, ch, w) for w, _, _ in pts}
            x = np.array([p[1] for p in pts])
            y = np.array([p[2] for p in pts])
            n = len(x)
            sxx = float(((x - x.mean()) ** 2).sum())
            for w, xi, yi in pts:
                r = got[(seg, ch, w)]
                assert (r.spend, r.gmv, r.n) == (xi, yi, n)
                if sxx == 0:
                    assert r.fitted is None and r.lower is None and r.upper is None
                    continue
                slope, intercept = np.polyfit(x, y, 1)
                fitted = intercept + slope * xi
                assert r.fitted == pytest.approx(fitted, rel=1e-9)
                if n < 3:
                    assert r.lower is None and r.upper is None
                    continue
                resid = y - (intercept + slope * x)
                s = math.sqrt(float(resid @ resid) / (n - 2))
                half = t_quantile(0.975, n - 2) * s * math.sqrt(1 / n + (xi - x.mean()) ** 2 / sxx)
                assert r.lower == pytest.approx(fitted - half, rel=1e-9)
                assert r.upper == pytest.approx(fitted + half, rel=1e-9)
    assert set(got) == want_keys


def test_merged_order_keeps_each_order():
    from mixmodel.plans import families

    seqs = [("a", "c", "d"), ("b", "c"), ("a", "b", "e")]
    merged = families.merged_order(seqs)
    assert sorted(merged) == ["a", "b", "c", "d", "e"]
    for seq in seqs:
        assert [c for c in merged if c in seq] == list(seq)
    all_final = families.merged_order([families.family_order(f) for f in families.FAMILIES])
    for f in families.FAMILIES:
        assert [c for c in all_final if c in families.family_order(f)] == list(
            families.family_order(f))
    with pytest.raises(ValueError):
        families.merged_order([("x", "y"), ("y", "x")])


def test_rejection_report_matches_quarantine(spark, data_dir, tmp_path):
    from mixmodel.plans import prep

    path = str(tmp_path / "quarantine")
    report = {(r.sub_category, r.reason): r
              for r in prep.cleaning_rejections(spark, data_dir, quarantine_path=path).collect()}
    stored = spark.read.parquet(path)
    counts = {(r.sub_category, r.reason): r["count"]
              for r in stored.groupBy("sub_category", "reason").count().collect()}
    assert counts == {k: r.lines for k, r in report.items() if k[1] != "kept"}
    scoped = (spark.read.parquet(f"{data_dir}/order_lines.parquet")
              .filter("((year = 2015 AND month >= 7) OR (year = 2016 AND month <= 6)) AND "
                      "sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio')"))
    assert sum(r.lines for r in report.values()) == scoped.count()


@pytest.mark.parametrize("accuracy", [20, 100000])
def test_quartiles_of_wide_repeated_and_tiny_columns(spark, accuracy):
    """A coarse sketch leaves many values in the brackets, so the search takes several steps."""
    rng = np.random.default_rng(8)
    n = 3000
    data = {"wide": np.exp(rng.normal(0, 40, n)) * rng.choice([-1, 1], n), "few": rng.integers(0, 3, n) * 1.0,
            "same": np.full(n, 7.5), "close": 1e9 + rng.integers(0, 2000, n) * 1e-6}
    rows = [(*r, i if i < 4 else None, None) for i, r in enumerate(zip(*(v.tolist() for v in data.values())))]
    names = [*data, "tiny", "none"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in data) + ", tiny int, none int").repartition(5)
    found = {r.column_name: r for r in profile.column_profile(df, accuracy=accuracy).collect()}
    data["tiny"] = np.arange(4.0)
    for name in names[:-1]:
        want = np.quantile(data[name], [0, 0.25, 0.5, 0.75, 1])
        r = found[name]
        assert [r.min, r.q1, r.median, r.q3, r.max] == pytest.approx(want.tolist(), rel=1e-12), name
    assert found["none"][1:] == (None,) * 6 + (n,)


def test_lines_of_unlisted_months_are_rejected(spark):
    # Made-up lines: one each of a listed month, an unlisted month and an unlisted vertical.
    rows = [("2015-07-02 10:00:00", 2015, 7, "Speaker"), ("2015-08-02 10:00:00", 2015, 8, "Speaker"),
            ("2015-08-02 10:00:00", 2015, 8, "Kite")]
    lines = spark.createDataFrame(
        [(*r, 10.0, 1, "COD", 2, "HomeAudio", 20.0, 1) for r in rows],
        "order_date string, year int, month int, vertical string, gmv double, units long, payment_type string, "
        "sla int, sub_category string, product_mrp double, product_procurement_sla int")
    products = spark.createDataFrame([("Speaker",)], "vertical string")
    months = spark.createDataFrame([(2015, 7), (2016, 8)], "year int, month int")
    tagged = cleaning.with_rejection_reason(lines, products, months)
    assert tagged.columns == [*lines.columns, "reason"]
    assert {(r.month, r.vertical): r.reason for r in tagged.collect()} == {
        (7, "Speaker"): "kept", (8, "Speaker"): "unlisted_month", (8, "Kite"): "unlisted_vertical"}


def test_holdout_prediction_needs_a_fit(spark):
    # Made-up weeks: the second segment has no coefficients.
    weeks = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("b", 1, 2.0)], "sub_category string, week int, x double")
    coefs = spark.createDataFrame([("a", "(Intercept)", 1.0), ("a", "x", 3.0)],
                                  "sub_category string, term string, estimate double")
    scored = regression.predict(weeks, regression.coefficients_map(coefs, ["sub_category"]), ["sub_category"], ["x"])
    assert {(r.sub_category, r.week): r.predicted for r in scored.collect()} == {
        ("a", 1): 7.0, ("a", 2): None, ("b", 1): None}


def test_adstock_keeps_the_whole_history(spark):
    """Made-up spend in one early week still counts 80 weeks later."""
    spend = [1000.0] + [0.0] * 79
    panel_rows = spark.createDataFrame(
        [("a", w, x) for w, x in enumerate(spend, start=1)], "sub_category string, week int, tv double")
    rows = timeseries.adstock(panel_rows, ["sub_category"], ["tv"], 0.5).orderBy("week").collect()
    stock = 0.0
    for row, x in zip(rows, spend):
        stock = x + 0.5 * stock
        assert row.tv_adstock == pytest.approx(stock, rel=1e-12)


def test_order_time_with_a_line_break_is_refused(spark):
    from mixmodel.functions import dates

    df = spark.createDataFrame([("2015-07-01 10:00:00",), ("2015-07-01 10:00:00\n",)], "order_date string")
    found = [r[0] for r in df.select(dates.parse_order_time("order_date")).collect()]
    assert found[0] is not None and found[1] is None


def test_csv_columns_are_matched_by_header(spark, small_dir, tmp_path):
    from mixmodel.sources.tables import load, read_order_lines

    lines = load(spark, small_dir, "order_lines").limit(50)
    turned = str(tmp_path / "turned")
    lines.select(*reversed(lines.columns)).coalesce(1).write.option("header", True).csv(turned)
    back = read_order_lines(spark, turned, fmt="csv")
    assert back.columns == lines.columns
    assert back.agg(F.sum("year"), F.sum("month")).first() == lines.agg(F.sum("year"), F.sum("month")).first()
    short = str(tmp_path / "short")
    lines.drop("month").coalesce(1).write.option("header", True).csv(short)
    with pytest.raises(ValueError, match="month"):
        read_order_lines(spark, short, fmt="csv")


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    from mixmodel.plans.outputs import write_table

    empty = spark.createDataFrame([], "reason string, n long")
    back = write_table(empty, str(tmp_path / "empty"), partition_by=("reason",))
    assert back.columns == ["reason", "n"] and back.count() == 0


def test_null_in_an_aliased_predictor_gives_no_prediction(spark):
    coefs = spark.createDataFrame(
        [("a", config.INTERCEPT, 1.0), ("a", "x", 2.0), ("a", "copy", None)],
        "sub_category string, term string, estimate double")
    rows = spark.createDataFrame([("a", 1, 3.0, 3.0, None), ("a", 2, 3.0, None, None)],
                                 "sub_category string, week int, x double, copy double, unused double")
    scored = regression.predict(rows, regression.coefficients_map(coefs, ["sub_category"]),
                                ["sub_category"], ["x", "copy", "unused"]).orderBy("week").collect()
    assert [r.predicted for r in scored] == [7.0, None]
