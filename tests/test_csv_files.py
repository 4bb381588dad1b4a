"""CSV round-trip and quarantine tests. The malformed records are intentional."""

import bz2
import gzip
from collections import Counter
from datetime import date, datetime
from pathlib import Path

from basketcast import cli
from basketcast.operators.events import filter_valid_events
from basketcast.plans import audience
from basketcast.plans.csv_exchange import export_csv_files, load_csv_files
from basketcast.sources.inputs import BEHAVIOR_LOG, ITEM_CATALOG
from tests.compare import assert_same_rows, run_sql
from tests.shops import messy_tables, write_shop
from tests.test_streaming import delete_last_commit

HEADER = "event_id,user_id,item_id,behavior,ts,received_at"
TIMES = "2023-11-05 01:30:00.000001,2023-11-05 02:00:00"
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        "#tag",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "\r",
        "\t",
        "null",
        "\\N",
        "語🙂",
        "x" * 20_000,
    ),
]
MALFORMED_RECORDS = {
    f"11,2,3,1,{TIMES},x": "field_count",
    f"12,,3,1,{TIMES},": "field_count",
    "13,2,3": "field_count",
    f'14,"2,3,1,{TIMES}': "field_count",
    "15,,3,9,unknown,2023-11-05 02:00:00": "bad_time",
    "16,2,3,1,2023-02-29 01:00:00,2023-11-05 02:00:00": "bad_time",
    "17,2,3,1,2023-11-05 02:00:00,2023-11": "bad_time",
    f"18,2,,9,{TIMES}": "missing",
    f"19,2,3,,{TIMES}": "missing",
    f"20,two,3,1,{TIMES}": "bad_id",
    f"21,2,{2**63},1,{TIMES}": "bad_id",
    f"22,2,3,5,{TIMES}": "bad_behavior",
    f"23,2,3,buy,{TIMES}": "bad_behavior",
}


def write_lines(path: Path, *lines: str, ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)
    path.write_bytes(compress(ending.join(lines).encode()))


def read_quarantined_rows(spark, output_dir: Path, table: str) -> list[tuple]:
    rows = spark.read.parquet(str(output_dir / "csv_quarantine" / table)).collect()
    return sorted((row.record, row.reason, Path(row.file_name).name) for row in rows)


def test_round_trip_is_lossless_and_readable_by_downstream_jobs(large_scale, tmp_path):
    tables = messy_tables()
    spark = large_scale
    output_dir = str(tmp_path / "output")
    tables["item_catalog"] += [
        (n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    shop = write_shop(tmp_path / "shop", **tables)
    export_csv_files(spark, shop, str(tmp_path))
    records_df = load_csv_files(spark, str(tmp_path / "csv"), output_dir)
    assert records_df.count() == len(tables["behavior_log"])

    assert_same_rows(
        ITEM_CATALOG.read(spark, output_dir), ITEM_CATALOG.read(spark, shop)
    )
    loaded_df = BEHAVIOR_LOG.read(spark, output_dir).select(*BEHAVIOR_LOG.columns)
    assert_same_rows(loaded_df, filter_valid_events(BEHAVIOR_LOG.read(spark, shop)))
    assert_same_rows(
        audience.bounce_rate(spark, output_dir), run_sql(shop, audience.BOUNCE_RATE_SQL)
    )


def test_quarantines_malformed_records_with_text_file_name_and_reason(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    output_dir = tmp_path / "output"
    file_name = "behavior_log-2023-11-06.csv.gz"
    valid_lines = [f"1,2,3,4,{TIMES}", f'"1", 2 ,3,4,{TIMES}'.replace(" 0", "T0")]
    write_lines(
        csv_dir / file_name,
        "﻿" + HEADER,
        *MALFORMED_RECORDS,
        "",
        *valid_lines,
        ending="\r\n",
    )
    swapped_header = HEADER.replace("user_id,item_id", "item_id,user_id")
    write_lines(
        csv_dir / "behavior_log" / "swapped.csv", swapped_header, f"30,3,2,4,{TIMES}"
    )
    catalog_header = ",".join(ITEM_CATALOG.columns)
    write_lines(
        csv_dir / "item_catalog" / "a.csv",
        catalog_header,
        "3,old,old",
        "4,c",
        "5,c,b,x",
        ",c,b",
        "six,c,b",
    )
    write_lines(csv_dir / "item_catalog" / "b.csv.gz", catalog_header, '3,"",')

    rows = load_csv_files(spark, str(csv_dir), str(output_dir)).collect()
    timestamps = datetime(2023, 11, 5, 1, 30, 0, 1), datetime(2023, 11, 5, 2)
    accepted = (1, date(2023, 11, 6), "accepted", 2, 3, 4, *timestamps, "", None)
    rejected = [
        (int(text[:2]), accepted[1], reason, *[None] * 7)
        for text, reason in MALFORMED_RECORDS.items()
    ]
    assert sorted(rows)[:-1] == [accepted, accepted, *rejected]
    assert max(rows).file_day > date(2024, 1, 1)
    assert read_quarantined_rows(spark, output_dir, "behavior_log") == [
        *((text, reason, file_name) for text, reason in MALFORMED_RECORDS.items()),
        (f"30,3,2,4,{TIMES}", "bad_header", "swapped.csv"),
    ]
    assert read_quarantined_rows(spark, output_dir, "item_catalog") == [
        (",c,b", "missing", "a.csv"),
        ("3,old,old", "repeated_item", "a.csv"),
        ("4,c", "field_count", "a.csv"),
        ("5,c,b,x", "field_count", "a.csv"),
        ("six,c,b", "bad_id", "a.csv"),
    ]


def test_loads_records_exactly_once_across_reruns_restarts_and_new_files(
    spark, tmp_path
):
    csv_dir = tmp_path / "csv"
    output_dir = tmp_path / "output"
    write_lines(
        csv_dir / "behavior_log" / "first.csv",
        HEADER,
        *[f"1,2,3,4,{TIMES}"] * 2,
        "2,broken",
    )
    cli.main(["load_csv_files", str(csv_dir), "--output-dir", str(output_dir)])
    delete_last_commit(output_dir)
    write_lines(
        csv_dir / "behavior_log" / "more" / "second.csv.bz2", f"3,2,3,0,{TIMES}"
    )
    for _ in range(2):
        rows = load_csv_files(spark, str(csv_dir), str(output_dir)).collect()
        assert Counter(row.event_id for row in rows) == {1: 2, 2: 1, 3: 1}
    assert BEHAVIOR_LOG.read(spark, str(output_dir)).count() == 2
