"""Reference SQL for the queries with exact results, in DuckDB's dialect.

Each query's statement is in the `sql` directory of its package. The statements are written for
clarity rather than scale, and the tests compare the Spark jobs against them.
"""

import re
from importlib import resources

# Shared CTEs available to statements alongside the tables. Each may reference earlier ones.
_SHARED_RELATIONS = (
    "categorised_events",
    "timed_events",
    "export_fields",
    "export_events",
    "parsed_messages",
    "accepted_messages",
    "count_payloads",
    "current_history",
    "history_counts",
    "current_report",
)


def load_sql(package: str, name: str) -> str:
    """Load the statement `name` from a package and prepend the shared CTEs it depends on."""
    statement = f"SELECT * FROM (\n{_read(package, name)})"
    ctes: list[str] = []
    for relation in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b{relation}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(
                0, f"{relation} AS (\n{_read('clickledger.sources', relation)})"
            )
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement


def sql_names(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    files = (resources.files(package) / "sql").iterdir()
    return sorted(file.name.removesuffix(".sql") for file in files)


def _read(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
