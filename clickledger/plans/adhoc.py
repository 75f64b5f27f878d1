"""Ad hoc SQL queries over typed events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickledger.schema import LEADERBOARD_SIZE, SHOP_TYPES
from clickledger.sources.exports import read_events_csv
from clickledger.sources.tables import Table

EVENTS_VIEW = "shop_events"

# Spark also pushes the row number limit below the shuffle, so each event type's partition is small.
_LEADERBOARDS_SQL = f"""
    SELECT event_type, place, brand, event_count
    FROM (
        SELECT event_type, brand, count(*) AS event_count,
               row_number() OVER (
                   PARTITION BY event_type ORDER BY count(*) DESC, brand NULLS LAST
               ) AS place
        FROM {EVENTS_VIEW}
        WHERE event_type IN {SHOP_TYPES}
        GROUP BY event_type, brand
    )
    WHERE place <= :size
"""


def query_events(
    events: DataFrame, query: str, view: str = EVENTS_VIEW, **parameters
) -> DataFrame:
    """Register `events` as temp view `view` and run `query`, binding kwargs to `:name` markers."""
    events.createOrReplaceTempView(view)
    return events.sparkSession.sql(query, args=parameters)


def query_exports(
    spark: SparkSession,
    csv_path: str,
    statements: Sequence[str],
    view: str = EVENTS_VIEW,
    multiline: bool = False,
) -> list[DataFrame]:
    """Run each statement on a typed temp view of the CSV files, without loading them to a table."""
    events = read_events_csv(spark, csv_path, multiline)
    return [query_events(events, statement, view) for statement in statements]


def show_or_store(
    result: DataFrame, path: str | None, num_rows: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Overwrite the table at `path` with `result`, or print `num_rows` rows if `path` is None."""
    if path is None:
        result.show(num_rows, truncate=False)
        return result
    table = Table(result.sparkSession, path)
    table.replace(result)
    return table.read()


def brand_leaderboards(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `size` brands for each of views, cart additions and purchases."""
    return query_events(events, _LEADERBOARDS_SQL, size=size)
