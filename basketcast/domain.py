"""Domain definitions: behaviour types, feature grouping keys and business thresholds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Behavior:
    """An event type. Its name is the prefix of all its summary columns."""

    name: str
    code: int | None

    def __str__(self) -> str:
        return self.name

    @property
    def matches(self) -> Column:
        """A predicate that matches events of this type."""
        return lit(True) if self.code is None else col("behavior") == self.code

    @property
    def count(self) -> Column:
        """The summary column holding the event count."""
        return col(f"{self}_count")

    @property
    def first(self) -> Column:
        """The summary column holding the earliest event timestamp."""
        return col(f"{self}_first")

    @property
    def last(self) -> Column:
        """The summary column holding the latest event timestamp."""
        return col(f"{self}_last")


# The four behaviour types and their codes in the event log.
CLICK = Behavior("click", 1)
FAV = Behavior("fav", 2)
CART = Behavior("cart", 3)
BUY = Behavior("buy", 4)
BEHAVIORS = (CLICK, FAV, CART, BUY)
ANY_BEHAVIOR = Behavior("event", None)

Keys = tuple[str, ...]
USER_KEYS = ("user_id",)
ITEM_KEYS = ("item_id",)
PAIR_KEYS = ("user_id", "item_id")
CATEGORY_KEYS = ("category_id",)
BRAND_KEYS = ("brand_id",)
GRAINS = {
    "pair": PAIR_KEYS,
    "user": USER_KEYS,
    "user_category": USER_KEYS + CATEGORY_KEYS,
    "user_brand": USER_KEYS + BRAND_KEYS,
    "item": ITEM_KEYS,
    "category": CATEGORY_KEYS,
    "brand": BRAND_KEYS,
}

# Default prediction date. Features only use events from before this date.
AS_OF = date(2023, 12, 1)

# Trailing window lengths, in days.
FEATURE_WINDOWS = (3, 7, 13, 25)
AUDIENCE_PERIODS = (3, 7, 15, 30)
RECENT_DAYS = 2
BASELINE_DAYS = 9
CANDIDATE_DAYS = 7
TRAINING_DAYS = 8
HALF_LIFE_DAYS = 3

# Thresholds for cleaning and auditing the event log.
TOP_CLICKERS = 20
MIN_USER_EVENTS = 10
CART_CAP = 50
ITEM_PURCHASE_CAP = 7000


@dataclass(frozen=True)
class Cleaning:
    """Settings for filtering out crawlers, then users with fewer than ``min_events`` events.

    Crawlers are the non-buyers among the ``top_clickers`` users with the most clicks. If ``strict``
    is set, all top clickers and all non-buyers are treated as crawlers.
    """

    top_clickers: int = TOP_CLICKERS
    min_events: int = MIN_USER_EVENTS
    strict: bool = False


NO_CLEANING = Cleaning(top_clickers=0, min_events=0)
