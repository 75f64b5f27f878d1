"""Wire formats for event and count messages, shared by batch and streaming jobs.

An event message has no key, and its value is a JSON object of strings. A count message has
the key `event_type_agg`, and its value is a JSON object mapping event type to count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions import evaluate_once
from clickledger.functions.events import parsed_numbers, to_wire_string
from clickledger.functions.text import is_one_flat_object
from clickledger.schema import (
    COUNT_COLUMNS,
    COUNT_MESSAGE_KEY,
    EVENT_COLUMNS,
    SHOP_TYPES,
)

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def inspect_events(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Extract `event_type` and the requested `fields` as strings, and add a rejection `reason`.

    The reason is `empty`, `not_object` or `no_event_type`, or null for an accepted message.
    Each payload is parsed once, and unrequested fields are skipped.
    """
    field_names = list(dict.fromkeys([*fields, "event_type"]))
    schema = ", ".join(
        f"{name} STRING" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    payload = F.col("_payload")
    is_object = payload.isNotNull() & payload[_CORRUPT_RECORD_COLUMN].isNull()
    reason = (
        F.when(F.col("msg_value").isNull() | (F.col("msg_value") == ""), "empty")
        .when(~is_object, "not_object")
        .when(payload["event_type"].isNull(), "no_event_type")
    )
    parsed = evaluate_once(F.from_json("msg_value", schema, _STRICT_JSON_OPTIONS))
    return messages.withColumn("_payload", parsed).select(
        *messages.columns,
        *[F.when(is_object, payload[name]).alias(name) for name in field_names],
        reason.alias("reason"),
    )


def filter_accepted_events(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Return valid event messages, with `event_type` and the requested `fields` as strings."""
    return (
        inspect_events(messages, fields).filter(F.col("reason").isNull()).drop("reason")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize accepted messages into typed events."""
    events = filter_accepted_events(messages, EVENT_COLUMNS)
    return events.withColumns(parsed_numbers()).select(*EVENT_COLUMNS)


def filter_rejected(inspected: DataFrame) -> DataFrame:
    """Return the partition, offset, reason and raw payload of rows rejected by `inspect_events`."""
    rejected = inspected.filter(F.col("reason").isNotNull())
    return rejected.select("msg_partition", "msg_offset", "reason", "msg_value")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each typed event to a message, with all nine columns as strings."""
    return events.select(
        keyless_message_columns(
            F.struct(*[to_wire_string(name) for name in EVENT_COLUMNS])
        )
    )


def keyless_message_columns(payload: Column) -> list[Column]:
    """Return a null `msg_key` and a JSON `msg_value` built from a struct or map."""
    return [
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(payload).alias("msg_value"),
    ]


def encode_counts(counts: DataFrame, version: int = 0) -> DataFrame:
    """Build one message per window from rows of `window_end_ms`, `event_type` and `event_count`.

    The payload has no timestamp. The window end and `version` are sent as headers, so consumers
    can distinguish a correction or duplicate from a new window.
    """
    entries = F.sort_array(F.collect_list(F.struct("event_type", "event_count")))
    headers = F.create_map(
        F.lit("window_end_ms"),
        F.col("window_end_ms").cast("string"),
        F.lit("version"),
        F.lit(str(version)),
    )
    return (
        counts.groupBy("window_end_ms")
        .agg(F.to_json(F.map_from_entries(entries)).alias("msg_value"))
        .select(
            F.lit(COUNT_MESSAGE_KEY).alias("msg_key"),
            "msg_value",
            headers.alias("headers"),
        )
    )


def count_header(name: str) -> Column:
    """Return a count message's `window_end_ms` or `version` header, or null if it is missing."""
    return F.col("headers")[name].try_cast("long")


def get_latest_count_messages(messages: DataFrame) -> DataFrame:
    """Return the latest version of the `encode_counts` message for each `window_end_ms`."""
    window_end_ms = count_header("window_end_ms")
    version = count_header("version")
    return (
        messages.filter(
            (F.col("msg_key") == COUNT_MESSAGE_KEY) & window_end_ms.isNotNull()
        )
        .groupBy(window_end_ms.alias("window_end_ms"), "msg_key")
        .agg(F.max_by("msg_value", version).alias("msg_value"))
    )


def decode_counts(messages: DataFrame) -> DataFrame:
    """Filter to count messages and parse each payload into the map column `counts`.

    The map is null unless the payload is a single JSON object whose values are all 64-bit integers.
    """
    parsed = evaluate_once(
        F.from_json("msg_value", "map<string,bigint>", _STRICT_JSON_OPTIONS)
    )
    all_non_null = F.forall(F.map_values("counts"), lambda count: count.isNotNull())
    is_valid = all_non_null & is_one_flat_object("msg_value")
    return (
        messages.filter(F.col("msg_key") == COUNT_MESSAGE_KEY)
        .withColumn("counts", parsed)
        .withColumn("counts", F.when(is_valid, F.col("counts")))
    )


def dense_counts() -> list[Column]:
    """Expand `counts` into the three count columns: 0 for a missing key, null for a null map."""
    counts = F.col("counts")
    return [
        F.when(counts.isNotNull(), F.coalesce(counts[event_type], F.lit(0))).alias(name)
        for event_type, name in zip(SHOP_TYPES, COUNT_COLUMNS, strict=True)
    ]


def build_chart_points(messages: DataFrame) -> DataFrame:
    """Build one chart point per count message, with its ID, `received_ms` and a `readable` flag."""
    return decode_counts(messages).select(
        "msg_partition",
        "msg_offset",
        F.unix_millis("arrived_at").alias("received_ms"),
        F.col("counts").isNotNull().alias("readable"),
        *dense_counts(),
    )
