"""Write the behaviour log and item catalogue as CSV, and read them without dropping any records.

Files are UTF-8 with a header and RFC 4180 quoting, optionally compressed. An empty field is null,
and a quoted empty field is an empty string. A table consists of the files whose names start with
the table name, plus all files nested under directories whose names do.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    from_csv,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    to_csv,
    trim,
    when,
)
from pyspark.sql.types import DataType

from basketcast.operators.events import has_known_behavior
from basketcast.operators.skew import balanced_join
from basketcast.sources import files
from basketcast.sources.day_tables import rebalance_for_write
from basketcast.sources.inputs import BEHAVIOR_LOG, ITEM_CATALOG, TEXT, TIME, InputTable
from basketcast.sources.workspace import materialize

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CORRUPT_RECORD_COLUMN = "_corrupt_record"
READ_OPTIONS = {
    **CSV_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # By default a quoted empty field is also null. Use Unicode noncharacters as the null sentinel.
    "nullValue": "\ufdd0\ufdd1",
}

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
ID_COLUMNS = ("event_id", "user_id", "item_id")
TIME_PATTERN = r"^ *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})? *\z"
LAST_DATE_PATTERN = r".*(\d{4}-\d\d-\d\d)"


def write_log(log_df: DataFrame, csv_dir: str) -> None:
    """Write all log columns as compressed CSV, partitioned by arrival date."""
    dated_df = log_df.withColumn("received_day", col("received_at").cast("date"))
    _write_csv(
        rebalance_for_write(dated_df, "received_day"),
        BEHAVIOR_LOG,
        csv_dir,
        "received_day",
    )


def write_catalog(catalog_df: DataFrame, csv_dir: str) -> None:
    """Write the item catalogue as compressed CSV."""
    _write_csv(catalog_df.select(*ITEM_CATALOG.columns), ITEM_CATALOG, csv_dir)


def get_table_glob(table: InputTable, csv_dir: str) -> str:
    """Return the glob pattern that matches a table's files and directories."""
    return files.child(csv_dir, f"{table.name}*")


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Return batch or streaming text lines as ``record``, ``file_name`` and ``file_day``.

    ``file_day`` is parsed from the file or parent directory name, falling back to the file's
    modification date.
    """
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    path_date = regexp_extract(substring_index(path, "/", -2), LAST_DATE_PATTERN, 1)
    file_day = coalesce(path_date.try_cast("date"), modified_at.cast("date"))
    return lines_df.select("value", path, file_day).toDF(
        "record", "file_name", "file_day"
    )


def validate_log(lines_df: DataFrame) -> DataFrame:
    """Parse lines from ``with_file_metadata`` into the log columns and a validation ``verdict``.

    Headers and blank lines are dropped. The verdict is the first of these that applies:

    - ``field_count``: the record does not have six fields
    - ``bad_time``: ``ts`` or ``received_at`` is not a full timestamp
    - ``missing``: an ID or the behaviour is empty
    - ``bad_id``: an ID is not a 64-bit integer
    - ``bad_behavior``: the behaviour is not 1 to 4
    - ``bad_header``: the file's header has a different column order, so no field can be trusted
    - ``accepted``: the record is valid, and its raw ``record`` text is set to null

    Each record is one line, so an unbalanced quote cannot corrupt other records and large
    uncompressed files remain splittable.
    """
    column_names = list(BEHAVIOR_LOG.columns)
    fields = col("fields")
    parsed = from_csv("record", _string_schema(BEHAVIOR_LOG), READ_OPTIONS)
    typed_df = lines_df.withColumn("fields", parsed).withColumns(
        _cast_fields(BEHAVIOR_LOG, fields)
    )

    header_names = array(*(lower(trim(fields[name])) for name in column_names))
    is_header = isnull("event_id") & (
        sort_array(header_names) == lit(sorted(column_names))
    )
    verdict = (
        when(trim("record") == "", None)
        .when(is_header, when(header_names != lit(column_names), BAD_HEADER))
        .when(fields[CORRUPT_RECORD_COLUMN].isNotNull(), "field_count")
        .when(_any_null("ts", "received_at"), "bad_time")
        .when(
            _any_null(*(fields[name] for name in (*ID_COLUMNS, "behavior"))), "missing"
        )
        .when(_any_null(*ID_COLUMNS), "bad_id")
        .when(~has_known_behavior(), "bad_behavior")
        .otherwise(ACCEPTED)
    )
    record = when(col("verdict") != ACCEPTED, col("record"))
    validated_df = (
        typed_df.withColumn("verdict", verdict)
        .withColumn("record", record)
        .drop("fields")
    )
    # Count bad headers during parsing to avoid a second pass over the data.
    observation = Observation()
    bad_header_count = count_if(col("verdict") == BAD_HEADER).alias(BAD_HEADER)
    records_df = materialize(
        validated_df.observe(observation, bad_header_count)
    ).filter(isnotnull("verdict"))
    return (
        _reject_bad_header_files(records_df)
        if observation.get[BAD_HEADER]
        else records_df
    )


def validate_catalog(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the catalogue columns with ``file_name``, ``record`` and a validation ``verdict``.

    The verdict is ``field_count``, ``missing``, ``bad_id`` or ``accepted``, as in ``validate_log``.
    Values may span multiple lines. The read fails if a file's header does not match the schema.
    """
    reader = spark.read.schema(_string_schema(ITEM_CATALOG)).options(**READ_OPTIONS)
    records_df = reader.csv(
        get_table_glob(ITEM_CATALOG, csv_dir),
        header=True,
        enforceSchema=False,
        multiLine=True,
        recursiveFileLookup=True,
    )
    fields = struct(*ITEM_CATALOG.columns)
    item_id = col("item_id")
    verdict = (
        when(isnotnull(CORRUPT_RECORD_COLUMN), "field_count")
        .when(item_id.isNull(), "missing")
        .when(item_id.try_cast("long").isNull(), "bad_id")
        .otherwise(ACCEPTED)
    )
    validated_df = records_df.select(
        *(
            value.alias(name)
            for name, value in _cast_fields(ITEM_CATALOG, fields).items()
        ),
        col("_metadata.file_path").alias("file_name"),
        coalesce(CORRUPT_RECORD_COLUMN, to_csv(fields, CSV_DIALECT)).alias("record"),
        verdict.alias("verdict"),
    )
    # Materialize before column pruning: Spark only checks the field count if all columns are read.
    return materialize(validated_df)


def _reject_bad_header_files(validated_df: DataFrame) -> DataFrame:
    """Reject the otherwise accepted records of every file that contains a ``bad_header``."""
    is_bad_header = col("verdict") == BAD_HEADER
    bad_files_df = (
        validated_df.filter(is_bad_header)
        .select("file_name", lit(True).alias("odd"))
        .distinct()
    )
    should_reject = col("odd") & (col("verdict") == ACCEPTED)
    rebuilt_record = concat_ws(
        ",", *(col(name).cast("string") for name in BEHAVIOR_LOG.columns)
    )
    updates = {
        "verdict": when(should_reject, BAD_HEADER).otherwise(col("verdict")),
        "record": when(should_reject, rebuilt_record).otherwise(col("record")),
    }
    flagged_df = balanced_join(
        validated_df.filter(~is_bad_header), materialize(bad_files_df), ("file_name",)
    )
    return flagged_df.withColumns(updates).select(*validated_df.columns)


def _write_csv(
    df: DataFrame, table: InputTable, csv_dir: str, *partition_columns: str
) -> None:
    """Write gzipped CSV, casting timestamps to strings as the default format drops microseconds."""
    timestamp_casts = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if "timestamp" in dtype
    }
    writer = (
        df.withColumns(timestamp_casts)
        .write.partitionBy(*partition_columns)
        .options(**CSV_DIALECT)
    )
    writer.csv(files.child(csv_dir, table.name), header=True, compression="gzip")


def _string_schema(table: InputTable) -> str:
    """Return an all-string schema, so that only a wrong field count marks a record as corrupt."""
    return ", ".join(
        f"{name} string" for name in (*table.columns, CORRUPT_RECORD_COLUMN)
    )


def _cast_fields(table: InputTable, fields: Column) -> dict[str, Column]:
    """Cast each field to its declared type, returning null for malformed values."""

    def cast_field(raw_value: Column, dtype: DataType) -> Column:
        if dtype == TIME:
            return when(raw_value.rlike(TIME_PATTERN), raw_value.try_cast(dtype))
        return raw_value if dtype == TEXT else raw_value.try_cast(dtype)

    return {
        name: cast_field(fields[name], dtype) for name, dtype in table.columns.items()
    }


def _any_null(*columns: str | Column) -> Column:
    return greatest(*map(isnull, columns))
