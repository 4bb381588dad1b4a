"""Check sale outlooks against known priors and a holdout month, and survival curves by hand."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from basketcast.domain import AS_OF
from basketcast.operators import outlook
from basketcast.plans import demand
from basketcast.plans.audience import NON_FIRST_VISIT_ORDER_RATE_SQL
from tests.compare import assert_same_rows, index_by_key, run_sql
from tests.shops import log_rows, messy_tables, write_shop

BACKTEST_DATE = date(2023, 11, 1)


def test_priors_are_recovered_from_simulated_brands(spark):
    rng, size = np.random.default_rng(5), 20_000
    brands = pd.DataFrame(
        {name: rng.integers(0, 60, size) for name in ("buy_count", "visitors")}
    )
    brands["later_buys"] = rng.binomial(
        brands.buy_count, rng.beta(0.3 * 8, 0.7 * 8, size)
    )
    brands["buyers"] = rng.poisson(0.2 * brands.visitors * rng.gamma(4, 1 / 4, size))
    (priors,) = outlook.fit_priors(
        spark.createDataFrame(brands.assign(as_of=1))
    ).collect()
    assert priors[1:] == pytest.approx((0.3, 8, 0.2, 1 / 4), rel=0.05)


def test_rates_shrink_to_global_rate_with_one_prior_strength_per_day(
    large_scale, messy_shop
):
    rows = demand.brand_sale_outlook(large_scale, messy_shop).toPandas()
    assert rows.sale_chance.between(0, 1).all()
    assert (rows.sold.isna() == (rows.as_of == AS_OF)).all()
    for day in (BACKTEST_DATE, AS_OF):
        raw = run_sql(
            messy_shop, NON_FIRST_VISIT_ORDER_RATE_SQL.replace("2023-12-01", str(day))
        )
        raw = raw.to_pandas().set_index("brand_id").sort_index()
        actual = rows[rows.as_of == day].set_index("brand_id").sort_index()
        unsmoothed_cols = ["buy_count", "later_rate"]
        pd.testing.assert_frame_equal(actual[unsmoothed_cols], raw[unsmoothed_cols])
        global_rate = raw.later_buys.sum() / raw.buy_count.sum()
        rate = actual.smoothed_rate
        implied_strengths = (raw.later_buys - rate * raw.buy_count) / (
            rate - global_rate
        )
        prior_strength = implied_strengths[
            (raw.later_rate - global_rate).abs().idxmax()
        ]
        assert prior_strength > 0
        expected = (raw.later_buys + prior_strength * global_rate) / (
            raw.buy_count + prior_strength
        )
        np.testing.assert_allclose(actual.smoothed_rate, expected)


def test_backtest_has_no_leakage_from_holdout_month(spark, messy_shop, tmp_path):
    tables = messy_tables()
    cutoff = datetime(2023, 11, 1)
    tables["behavior_log"] = [
        row for row in tables["behavior_log"] if (row[4] or cutoff) < cutoff
    ]
    outlooks = [
        demand.brand_sale_outlook(spark, shop)
        .where(f"as_of = '{BACKTEST_DATE}'")
        .drop("sold")
        for shop in (messy_shop, write_shop(tmp_path, **tables))
    ]
    assert_same_rows(*outlooks)


def test_horizon_is_thirty_days_and_smoothed_rate_is_null_without_orders(
    spark, tmp_path
):
    visits = [(1, item, 1, "2023-10-31 23:59:59") for item in (1, 2, 3)]
    sales = zip(
        (1, 2, 3, 4), ("2023-11-01", "2023-11-30 23:59:59", "2023-12-01", "2023-11-09")
    )
    log = log_rows(*visits, *((2, item, 4, ts) for item, ts in sales))
    catalog = [(item, None, f"b{item}") for item in (1, 2, 3, 4)]
    shop = write_shop(tmp_path, behavior_log=log, item_catalog=catalog)
    rows = index_by_key(
        demand.brand_sale_outlook(spark, shop).where("sold IS NOT NULL"), "brand_id"
    )
    assert {brand: row[2:] for brand, row in rows.items()} == {
        brand: (0, None, None, 0.0, sold)
        for brand, sold in {"b1": 1, "b2": 1, "b3": 0}.items()
    }


def test_sale_probability_outperforms_raw_rate_and_constant_baselines(
    spark, medium_shop, tmp_path
):
    rows = demand.brand_sale_outlook(
        spark, medium_shop, output_dir=str(tmp_path)
    ).toPandas()
    rows = rows[rows.as_of == BACKTEST_DATE]
    (errors,) = pd.read_parquet(tmp_path / "brand_outlook_errors").itertuples()
    assert errors.sale_chance_error == pytest.approx(
        ((rows.sale_chance - rows.sold) ** 2).mean()
    )
    assert errors.constant_error == pytest.approx(rows.sold.var(ddof=0))
    assert errors.sale_chance_error < 0.9 * min(
        errors.constant_error, errors.later_rate_error
    )


@pytest.fixture(scope="module")
def soap_shop(tmp_path_factory) -> str:
    """Write a shop with soap repurchase gaps of 5, 5, 10 days and censored gaps of 2, 5, 20."""
    days_by_user = {
        1: ["15 23:00", "15 08:00", "20", "25"],
        2: ["20", "30"],
        3: ["10"],
        4: ["28", "28"],
    }
    buys = [
        (user, 1, 4, f"2023-11-{day}")
        for user, days in days_by_user.items()
        for day in days
    ]
    other_events = [
        (3, 1, 4, "2023-12-01"),
        (3, 1, 3, "2023-11-12"),
        (3, 2, 4, "2023-11-12"),
    ]
    log = log_rows(
        *buys, *other_events, (5, 3, 4, "2023-11-01"), (5, 4, 4, "2023-11-01")
    )
    catalog = [(1, "soap", None), (2, "", None), (3, None, None)]
    return write_shop(
        tmp_path_factory.mktemp("soap"), behavior_log=log, item_catalog=catalog
    )


def test_users_without_repurchase_stay_at_risk_until_censored(spark, soap_shop):
    curves = index_by_key(
        demand.repurchase_survival_curves(spark, soap_shop), "category_id", "gap_days"
    )
    assert {key: row[2:] for key, row in curves.items()} == {
        ("soap", 2): (6, 0, 1, 1),
        ("soap", 5): (5, 2, 1, pytest.approx(0.6)),
        ("soap", 10): (2, 1, 0, pytest.approx(0.3)),
        ("soap", 20): (1, 0, 1, pytest.approx(0.3)),
        ("", 18): (1, 0, 1, 1),
    }


def test_repurchase_cycle_summarizes_survival_curve(spark, soap_shop):
    cycles = index_by_key(demand.repurchase_cycles(spark, soap_shop), "category_id")
    assert cycles["soap"][1:] == pytest.approx((6, 3, 5, 0.7, 0.2808, 0.9877), abs=1e-4)
    assert cycles[""][1:] == (1, 0, None, 0, None, None)
