"""Builders for small test datasets. All users, items, names and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketcast.sources import inputs

TABLES = {
    table.name: table
    for table in vars(inputs).values()
    if isinstance(table, inputs.InputTable)
    and table not in (inputs.ACTIONS, inputs.WANTED_PAIRS)
}
BEHAVIOR_CODES = [
    ("click", 1),
    ("view", 1),
    ("fav", 2),
    ("cart", 3),
    ("basket", 3),
    ("buy", 4),
    ("4", 4),
]
MIDNIGHT = datetime(2023, 12, 1)
TICK = timedelta(microseconds=1)

HOT_USER = 7
HOT_ITEM = 3
CRAWLER = 900
HOARDER = 901
NEWCOMER = 902


def write_part(
    data_dir: Path | str, table_name: str, rows: list[tuple], part: int = 0
) -> None:
    """Write one Parquet part file to a table in the data directory."""
    schema = to_arrow_schema(TABLES[table_name].schema)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_shop(data_dir: Path | str, **tables: list[tuple]) -> str:
    """Write the given rows as two files per table and return the path. Omitted tables are empty."""
    for table_name in TABLES:
        rows = tables.get(table_name, [])
        write_part(data_dir, table_name, rows[0::2], 0)
        write_part(data_dir, table_name, rows[1::2], 1)
    return str(data_dir)


def log_rows(*actions: tuple, first_id: int = 1) -> list[tuple]:
    """Build log rows from ``(user, item, behavior, time)``, with sequential IDs and no arrival delay."""
    parsed_actions = [(*rest, datetime.fromisoformat(time)) for *rest, time in actions]
    return [
        (event_id, *action, action[-1])
        for event_id, action in enumerate(parsed_actions, first_id)
    ]


def messy_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate input tables with ties, nulls, duplicates, hot keys and boundary timestamps."""
    rng = random.Random(seed)
    log = _messy_log(rng)
    return {
        "behavior_log": log,
        "item_catalog": _messy_catalog(rng),
        "late_events": _messy_deliveries(rng, log),
        "prediction_lists": _messy_lists(rng),
        "log_lines": [
            (line_number, rng.choice(["a.csv", "A.csv", ""]), text)
            for line_number, text in enumerate([text for text, _ in RAW_LINE_CASES] * 2)
        ],
        "events": [
            (1, MIDNIGHT, 5, "View", '{"k": 7}'),
            (2, MIDNIGHT, 5, "signup", '{"k": 7}'),
            (3, None, 5, "buy", '{"k": 7}'),
            (4, MIDNIGHT, None, "buy", '{"k": 7}'),
            (5, MIDNIGHT, 5, "buy", '{"k": "seven"}'),
            (6, MIDNIGHT, 5, None, None),
        ],
        "behavior_codes": BEHAVIOR_CODES,
        "popularity_weights": [
            ("plain", *map(Decimal, ("0.10", "1.00", "1.00", "5.00"))),
            ("Plain", *map(Decimal, ("0.00", "0.00", "0.00", "0.00"))),
            ("it's odd", *map(Decimal, ("-0.07", "9999.99", "0.29", "-3.00"))),
        ],
    }


# Raw export lines, most of them deliberately malformed, with their expected validation status.
RAW_LINE_CASES = [
    ("1,2,3,click,2023-11-05 01:30:00", "accepted"),
    (" 001 , 2 , 3 , BuY , 2023-03-12 02 ", "accepted"),
    ("999999999999999999,0,3,4,2024-02-29 23:59:59", "accepted"),
    ("1,2,3,cart,0001-01-01 00", "accepted"),
    ("1,2,3,cart,1582-10-10 00", "accepted"),
    ("1,2,3,cart,9999-12-31 23", "accepted"),
    (None, "blank"),
    ("", "blank"),
    ("   ", "blank"),
    ("event_id,user_id,item_id,action,time", "header"),
    ("\t", "field_count"),
    ("1\t2\t3\tclick\t2023-11-05 01", "field_count"),
    ("1,2,3,click", "field_count"),
    ("1,2,3,click,2023-11-05 01,", "field_count"),
    ("1,2,3,click,2023-11-05 01" + ",x" * 10_000, "field_count"),
    (" event_id,user_id,item_id,action,time", "bad_id"),
    (",,,,", "bad_id"),
    ("1000000000000000000,2,3,click,2023-11-05 01", "bad_id"),
    ('1,"2",3,click,2023-11-05 01', "bad_id"),
    ("1,-2,3,nonsense,never", "bad_id"),
    ("1,2,3\n,click,2023-11-05 01", "bad_id"),
    ("1,2,\N{FULLWIDTH DIGIT THREE},click,2023-11-05 01", "bad_id"),
    ("1,2,3,,2023-11-05 01", "bad_action"),
    ("1,2,3,\tclick,2023-11-05 01", "bad_action"),
    ("1,2,3,clic\N{KELVIN SIGN},2023-11-05 01", "bad_action"),
    ("1,2,3,click,", "bad_time"),
    ("1,2,3,click,2023-02-29 01", "bad_time"),
    ("1,2,3,click,2023-11-05 24", "bad_time"),
    ("1,2,3,click,2023-11-05 23:59:60", "bad_time"),
    ("1,2,3,click,2023-11-05 01:30", "bad_time"),
    ("1,2,3,click,2023-11-05T01:30:00", "bad_time"),
    ("1,2,3,click,2023-11-05 01:30:00\r", "bad_time"),
    ("1,2,3,click,0000-01-01 00:00:00", "bad_time"),
]


def _messy_time(rng: random.Random) -> datetime:
    days_back = rng.choice(
        [rng.randint(-1, 10), rng.randint(-1, 10), rng.randint(0, 35)]
    )
    midnight = MIDNIGHT - timedelta(days=days_back)
    offsets = [
        timedelta(0),
        -TICK,
        timedelta(hours=12),
        timedelta(seconds=rng.uniform(0, 86_399)),
    ]
    return midnight + rng.choice(offsets)


def _messy_action(rng: random.Random) -> tuple:
    user = HOT_USER if rng.random() < 1 / 3 else int(rng.expovariate(1 / 14)) - 2
    item = HOT_ITEM if rng.random() < 1 / 3 else int(rng.expovariate(1 / 9)) - 1
    behavior = rng.choices(
        [1, 2, 3, 4, 0, 9], [10, 2, 4, 0 if user % 4 == 0 else 3, 0.3, 0.3]
    )[0]
    action = (user, item, behavior, _messy_time(rng))
    return tuple(None if rng.random() < 0.02 else value for value in action)


def _messy_log(rng: random.Random) -> list[tuple]:
    actions = [_messy_action(rng) for _ in range(2_000)]
    actions += [(CRAWLER, item, 1, _messy_time(rng)) for item in range(120)]
    actions += [
        (HOARDER, item, 3, MIDNIGHT - timedelta(hours=item // 2 + 1))
        for item in range(56)
    ]
    actions += [
        (HOARDER, item, 4, MIDNIGHT - timedelta(hours=3)) for item in range(2, 7)
    ]
    first_purchase = datetime(2023, 11, 19)
    actions += [
        (NEWCOMER, 1, 1, first_purchase - TICK),
        (NEWCOMER, 1, 4, first_purchase),
    ]
    # Local times that are nonexistent or ambiguous during New York's DST transitions.
    for time in (datetime(2023, 3, 12, 2, 30), datetime(2023, 11, 5, 1, 30)):
        actions += [(HOT_USER, 5, behavior, time) for behavior in (1, 3, 4)]

    day = timedelta(days=1)
    delays = [timedelta(0)] * 6 + [-TICK, day, day + TICK, 5 * day]
    rng.shuffle(actions)
    rows = [
        (event_id, *action, (action[-1] or MIDNIGHT) + rng.choice(delays))
        for event_id, action in enumerate(actions)
    ]
    # Maximum and minimum 64-bit IDs, with event times that simulate extreme device clock skew.
    for behavior, time in product((3, 4), (datetime.min, datetime.max)):
        rows.append((len(rows), 2**63 - 1, -(2**63), behavior, time, MIDNIGHT))
    duplicated_row = (len(rows), 1, 2, 4, MIDNIGHT - 2 * day, MIDNIGHT)
    rows += rng.sample(rows, 150) + [duplicated_row] * 200
    rng.shuffle(rows)
    return rows


def _messy_catalog(rng: random.Random) -> list[tuple]:
    categories = ["c1", "c1", "c1", "C1", "c1 ", "", None]
    accented_brands = [
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ]
    brands = ["b1", "b1", "B1", "", None, *accented_brands, 'it\'s "x"', "long" * 500]
    item_ids = [item for item in range(-1, 130) if item % 11 != 6 and item != HOT_ITEM]
    other_rows = [
        (item, rng.choice(categories), rng.choice(brands)) for item in item_ids
    ]
    return [(HOT_ITEM, "c1", "b1"), *other_rows]


def _messy_deliveries(rng: random.Random, log: list[tuple]) -> list[tuple]:
    new_events = [(10_000 + i, *_messy_action(rng), MIDNIGHT) for i in range(60)]
    target_events = rng.sample(log, 150) + new_events
    deliveries = []
    for delivery_id in rng.sample(range(-50, 450), 500):
        event_id, *payload, received_at = rng.choice(target_events)
        payload = rng.choice(
            [payload, _messy_action(rng), (*payload[:2], 0, payload[3])]
        )
        deliveries.append(
            (
                delivery_id,
                event_id,
                *payload,
                received_at + rng.choice([-1, 0, 1]) * TICK,
            )
        )
    return deliveries


def _messy_lists(rng: random.Random) -> list[tuple]:
    edge_case_scores = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 0.5]
    rows = [("unusable", None, 3, 0.4), ("unscored", HOT_USER, HOT_ITEM, None)]
    for _ in range(600):
        score = rng.choice(
            [rng.choice(edge_case_scores), round(rng.random(), 2), rng.random()]
        )
        rows.append(
            (rng.choice(["pine", "pine", "Pine", ""]), *_messy_action(rng)[:2], score)
        )
    return rows + rows[:40]
