"""Small inputs for the training-data operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "bits",
    "count",
    "row",
    "item",
    "length",
    "content",
    "section",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def generate_prose(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    """Generate sentences over the given alphabet with Zipf-like word frequencies."""
    lexicon_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    lexicon = [
        "".join(lexicon_rng.choices(alphabet, k=lexicon_rng.randint(2, 8)))
        for _ in range(2000)
    ]
    words = text_rng.choices(
        lexicon, [1 / rank for rank in range(3, 2003)], k=num_words
    )
    return " ".join(
        word + text_rng.choice([""] * 30 + [",", ".", ".\n"]) for word in words
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two Words",
    "ÉCOLE École école İstanbul ǅ ẞ",
    "no\u00a0break\u2003em\x1cfile\x85next\x00null  \u3000 wide",
    "it's they'll  'RE 'd\n\n \n x  \t",
    "日本語のテキスト 😀👍🏽 e\u0301 ٣٤٥ 12,50",
    "<|endoftext|> </s>[INST]",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "echo " * 40,
    "a b c d e f g h i a b c d e f g h x a b c d e f g",
    "x" * 40_000,
    generate_prose(1, 12_000),
]
# In addition to the edge-case texts: a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
    (3, "another text under the id three"),
    (None, "a text without an id"),
    (-(2**63), "two words"),
]
