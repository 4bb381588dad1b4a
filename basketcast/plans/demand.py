"""Longer-horizon demand: next-month brand sale forecasts and repurchase survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import AS_OF, BRAND_KEYS, CATEGORY_KEYS, Keys
from basketcast.functions.clock import add_days
from basketcast.operators import monitoring, outlook, survival
from basketcast.operators.outlook import HORIZON_DAYS
from basketcast.plans.reading import read_catalog, read_events, read_history
from basketcast.plans.sql import with_event_views
from basketcast.sources.day_tables import DayTable, write_day_partition
from basketcast.sources.files import child
from basketcast.sources.workspace import resolve_output_dir


def brand_sale_outlook(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    group: Keys = BRAND_KEYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each brand's probability of a sale in the next month, and backtest on the previous one.

    Produces forecasts for ``as_of`` and, as a backtest, for ``horizon`` days earlier. Writes both
    to their date partitions of ``brand_outlook``, and the backtest's Brier scores to
    ``brand_outlook_errors``. The table name prefix is derived from ``group``.
    """
    output = resolve_output_dir(spark, output_dir)
    forecast_dates = [add_days(as_of, -horizon), as_of]
    table_name = f"{group[0].removesuffix('_id')}_outlook"
    events = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    forecast_df = outlook.forecast_group_sales(
        events, catalog, forecast_dates, group, horizon
    )
    stored_df = DayTable(spark, child(output, table_name)).replace_days(
        forecast_df, forecast_dates
    )
    errors = monitoring.brier_scores(
        stored_df, "sold", "sale_chance", "smoothed_rate", "later_rate"
    )
    write_day_partition(errors, output, f"{table_name}_errors", forecast_dates[0])
    return stored_df


def repurchase_survival_curves(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = CATEGORY_KEYS,
) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to repurchase per category, including censored spells."""
    spells = survival.purchase_spells(read_history(spark, data_dir, as_of, days), as_of)
    return survival.survival_curves(spells, read_catalog(spark, data_dir), group)


REPURCHASE_SURVIVAL_CURVES_SQL = with_event_views(
    """
    WITH buys AS (
        SELECT DISTINCT user_id, item_id, category_id, event_day FROM history
        WHERE behavior = 4 AND category_id IS NOT NULL),
    spells AS (
        SELECT a.category_id, min(b.event_day) IS NOT NULL AS returned,
               coalesce(min(b.event_day), DATE '2023-11-30') - a.event_day AS days
        FROM buys a LEFT JOIN buys b
          ON a.user_id = b.user_id AND a.item_id = b.item_id AND a.event_day < b.event_day
        GROUP BY a.user_id, a.item_id, a.category_id, a.event_day)
    SELECT category_id, gap_days, count(*) AS at_risk,
           count(*) FILTER (days = gap_days AND returned) AS repurchases,
           count(*) FILTER (days = gap_days AND NOT returned) AS censored,
           product(1 - repurchases / at_risk) OVER (PARTITION BY category_id ORDER BY gap_days)
               AS survival
    FROM (SELECT DISTINCT category_id, days AS gap_days FROM spells WHERE days > 0)
    JOIN spells USING (category_id) WHERE days >= gap_days GROUP BY category_id, gap_days"""
)


def repurchase_cycles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = CATEGORY_KEYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate the repurchase rate and median cycle within ``horizon`` days, to identify consumables."""
    curves = repurchase_survival_curves(spark, data_dir, as_of, days, group)
    return survival.summarize_survival_curves(curves, horizon, group)


REPURCHASE_CYCLES_SQL = f"""
WITH curves AS ({REPURCHASE_SURVIVAL_CURVES_SQL}),
ends AS (
    SELECT category_id, max(at_risk) AS spells,
           sum(if(gap_days <= 30, repurchases, 0))::BIGINT AS returns,
           min(if(gap_days <= 30, survival, 1)) AS s,
           sum(repurchases / at_risk / (at_risk - repurchases)) FILTER (gap_days <= 30) AS variance,
           CASE WHEN s > 0 AND s < 1 THEN exp(1.959963984540054 * sqrt(variance) / ln(s)) END AS f
    FROM curves GROUP BY category_id)
SELECT category_id, spells, returns AS repurchases,
       (SELECT min(gap_days) FROM curves c WHERE c.category_id = ends.category_id AND s < 1
                                             AND 2 * (1 - survival) >= 1 - s - 1e-12) AS cycle_days,
       1 - s AS return_share, 1 - pow(s, f) AS share_low, 1 - pow(s, 1 / f) AS share_high
FROM ends"""
