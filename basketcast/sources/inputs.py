"""Input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from basketcast.sources.files import child

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
WEIGHT = DecimalType(6, 2)

# Stored types that can be losslessly upcast to the declared type.
NARROWER = {
    ID: (ByteType(), ShortType(), IntegerType()),
    CODE: (ByteType(), ShortType()),
}


class InputError(ValueError):
    """Raised when an input table fails validation and would produce unreliable results."""


@dataclass(frozen=True)
class InputTable:
    """An input table and its required columns. Extra columns in the stored data are allowed."""

    name: str
    columns: dict[str, DataType]

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return child(data_dir, f"{self.name}.parquet")

    def check(self, actual_schema: StructType) -> None:
        """Raise ``InputError`` listing every declared column that is missing or incompatible."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        errors = [
            f"{name} is {actual_types[name].simpleString() if name in actual_types else 'missing'}, "
            f"expected {dtype.simpleString()}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) not in (dtype, *NARROWER.get(dtype, ()))
        ]
        if errors:
            raise InputError(
                f"{self.name} does not match its schema: {'; '.join(errors)}"
            )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` and validate its schema."""
        return self.read_at(spark, self.path(data_dir))

    def read_at(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from ``path``, validate its schema and upcast narrower types."""
        df = spark.read.parquet(str(path))
        self.check(df.schema)
        upcasts = {
            name: df[name].cast(dtype)
            for name, dtype in self.columns.items()
            if df.schema[name].dataType != dtype
        }
        return df.withColumns(upcasts) if upcasts else df


# Features only need the action columns. Arrival time is used by streaming, audits and corrections.
ACTIONS = InputTable(
    "behavior_log", dict(event_id=ID, user_id=ID, item_id=ID, behavior=CODE, ts=TIME)
)
BEHAVIOR_LOG = InputTable("behavior_log", dict(**ACTIONS.columns, received_at=TIME))
LATE_EVENTS = InputTable("late_events", dict(delivery_id=ID, **BEHAVIOR_LOG.columns))
ITEM_CATALOG = InputTable(
    "item_catalog", dict(item_id=ID, category_id=TEXT, brand_id=TEXT)
)
LOG_LINES = InputTable("log_lines", dict(line_id=ID, file_name=TEXT, line_text=TEXT))
TRACKING_EVENTS = InputTable(
    "events", dict(event_id=ID, ts=TIME, user_id=ID, event_type=TEXT, props=TEXT)
)
PREDICTION_LISTS = InputTable(
    "prediction_lists", dict(list_name=TEXT, user_id=ID, item_id=ID, score=DoubleType())
)
WANTED_PAIRS = InputTable("wanted_pairs", dict(user_id=ID, item_id=ID))
BEHAVIOR_CODES = InputTable("behavior_codes", dict(action_name=TEXT, behavior=CODE))
POPULARITY_WEIGHTS = InputTable(
    "popularity_weights",
    dict(
        scheme=TEXT,
        click_weight=WEIGHT,
        fav_weight=WEIGHT,
        cart_weight=WEIGHT,
        buy_weight=WEIGHT,
    ),
)
