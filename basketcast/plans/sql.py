"""DuckDB SQL fragments shared by the ``<JOB>_SQL`` reference queries. Spark never runs them.

The queries specify each job's output as directly as possible, using windows and self-joins that
would not scale. Available views include ``actions`` (valid events, with their ``age`` in days on
the prediction day), ``history`` (events before that day, with category and brand) and ``cleaned``.
"""

from basketcast.domain import BEHAVIORS, FEATURE_WINDOWS, Behavior

EVENT_VIEWS_SQL = """
WITH actions AS (
    SELECT *, ts::DATE AS event_day, date_trunc('hour', ts) AS event_hour,
           DATE '2023-12-01' - ts::DATE AS age
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND behavior BETWEEN 1 AND 4),
history AS (
    SELECT * FROM actions LEFT JOIN item_catalog USING (item_id) WHERE age >= 1),
kept_users AS (
    SELECT user_id FROM history GROUP BY user_id
    QUALIFY count(*) >= 10 AND (bool_or(behavior = 4)
        OR row_number() OVER (ORDER BY count(*) FILTER (behavior = 1) DESC, user_id) > 20)),
cleaned AS (
    SELECT * FROM history SEMI JOIN kept_users USING (user_id)),
windows (window_days) AS (VALUES (3), (7), (13), (25)),
periods (period_days) AS (VALUES (3), (7), (15), (30))
"""

COUNT_TEMPLATE = "count(*) FILTER (behavior = {code})"
LATEST_TS_TEMPLATE = "max(ts) FILTER (behavior = {code})"
AS_OF_SQL = "TIMESTAMP '2023-12-01'"


def with_event_views(query: str) -> str:
    """Wrap ``query`` in a statement that defines the CTEs in ``EVENT_VIEWS_SQL``."""
    return f"{EVENT_VIEWS_SQL}SELECT * FROM ({query})"


def render_per_behavior(template: str, *behaviors: Behavior) -> str:
    """Build a select list by formatting ``template`` with each behaviour's name ``{x}`` and ``{code}``."""
    return ", ".join(template.format(x=b, code=b.code) for b in behaviors or BEHAVIORS)


def side_by_side(columns: list[str], empty: str = "NULL") -> str:
    """Build a select list that pivots ``columns`` by feature window, filling nulls with ``empty``."""
    return ", ".join(
        f"coalesce(any_value({name}) FILTER (window_days = {days}), {empty}) AS {name}_{days}d"
        for name in columns
        for days in FEATURE_WINDOWS
    )


def elapsed_hours_sql(start: str, end: str) -> str:
    """Return a SQL expression for the fractional hours between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


COUNT_COLUMNS = [f"{b}_count" for b in BEHAVIORS]
COUNTS_SQL = render_per_behavior(COUNT_TEMPLATE + " AS {x}_count")
DECAYED_COUNTS_SQL = render_per_behavior(
    "sum(if(behavior = {code}, pow(0.5, age / 3), 0)) AS {x}_decayed"
)
PER_USER_SQL = render_per_behavior(
    COUNT_TEMPLATE + " / count(DISTINCT user_id) AS {x}_per_user"
)
PREFERENCES_SQL = render_per_behavior(
    "{x}_count - avg({x}_count) OVER (PARTITION BY user_id) AS {x}_preference"
)
RECENCY_SQL = ", ".join(
    [
        render_per_behavior(
            elapsed_hours_sql(LATEST_TS_TEMPLATE, AS_OF_SQL) + " AS {x}_last_hours"
        ),
        render_per_behavior("min(age) FILTER (behavior = {code}) AS {x}_last_days"),
    ]
)
METRICS_SQL = """correct / nullif(predicted, 0) AS precision_score,
    correct / nullif(bought, 0) AS recall_score,
    2 * correct / nullif(predicted + bought, 0) AS f1_score"""
