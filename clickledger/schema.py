"""Schemas and defaults shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = _build_schema(
    event_time=StringType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
ID_COLUMNS = ("product_id", "category_id", "user_id")
NUMBER_COLUMNS = (*ID_COLUMNS, "price")
TEXT_COLUMNS = tuple(name for name in EVENT_COLUMNS if name not in NUMBER_COLUMNS)

MESSAGE_SCHEMA = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    arrived_at=TimestampType(),
    msg_key=StringType(),
    msg_value=StringType(),
    headers=MapType(StringType(), StringType()),
)
MESSAGE_ID = ("msg_partition", "msg_offset")

CELL_SCHEMA = _build_schema(
    row_key=StringType(),
    family=StringType(),
    qualifier=StringType(),
    version_ms=LongType(),
    cell_value=StringType(),
)
CELL_KEY = ("row_key", "family", "qualifier")

REVIEW_SCHEMA = _build_schema(
    review_id=LongType(), user_session=StringType(), verdict=StringType()
)

# The documented event types in funnel order, and the count column for each.
VIEW, CART, PURCHASE = SHOP_TYPES = ("view", "cart", "purchase")
COUNT_COLUMNS = tuple(f"{event_type}_count" for event_type in SHOP_TYPES)

# Staff review verdicts that flag a session as abusive.
INVALID_VERDICTS = ("scraping", "fraud")

# Names that downstream consumers depend on: the count message key and the column families.
COUNT_MESSAGE_KEY = "event_type_agg"
HISTORY_FAMILY = "events"
REPORT_FAMILY = "report"

# Streaming window duration, number of points on the live chart, and rows per leaderboard.
WINDOW_MS = 2_000
RECENT_POINTS = 15
LEADERBOARD_SIZE = 20

# Default dashboard brands, in display order.
DEFAULT_BRANDS = (
    "samsung",
    "apple",
    "asus",
    "msi",
    "gigabyte",
    "dell",
    "hp",
    "lenovo",
    "sony",
    "intel",
)
