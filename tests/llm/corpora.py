"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import assert_same_rows, connect

SYLLABLES = "ka lo mi ren tus va sho né ßi ol".split()

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """_joined block count doc joined key kept label line n_words node rare_terms result row
    score shard size text_hash"""


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, count, syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or inserted."""
    parts = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(parts) + 1)
        parts[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(parts)


def tokens(text: str | None, lower: bool = False) -> list[bytes]:
    """Split the text into byte tokens on ASCII whitespace."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, blank, huge or repetitive texts and null, extreme or duplicate IDs."""
    rng = random.Random(99)
    duplicate_text = prose(rng, 70)
    null_id_text = prose(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "1234 ?!",
        "Solo",
        "no\N{NO-BREAK SPACE}break \x1c nul\0byte \N{GRINNING FACE} ÉCOLE école İ",
        "x" * 5000,
        "x" * 4999 + "y",
        "again " * 700,
        "\n".join(prose(rng, 400) for _ in range(400)),
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (first_id + 51, prose(rng, 65)),
        (first_id + 51, prose(rng, 66)),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (-(2**63), prose(rng, 55)),
        (2**63 - 2, null_id_text),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, f"doc_id long, text string {extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("extra")))


def sort_rows(rows) -> list[tuple]:
    """Sort rows into a deterministic order for comparison, allowing nulls in any column."""
    return sorted(map(tuple, rows), key=repr)


def merge_into_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Merge a set of positions into disjoint half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def assert_agrees_with_sql(result_df: DataFrame, data_dir: str, query: str) -> pa.Table:
    """Assert that the result matches the query on the query's columns; return the full result."""
    with connect(data_dir) as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert expected.num_rows > 0
    assert_same_rows(actual.select(expected.schema.names), expected)
    return actual
