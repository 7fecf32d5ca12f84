"""Shared test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bronzeyard.core.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size count node point cell tile bucket draw rank start end kind value version words "
    "owner document statistics cut spans shard role digest scope parts identity a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "Ünïcode İ K joined words 😀 and\x1cmore\x00 of them\n\n  indented it's <|endoftext|> ",
]


def random_text(seed, num_words: int, vocabulary: int = 2000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(spark, rows, schema: str, num_partitions: int = 3):
    """Create a DataFrame from the rows, adding a column for each conflicting name it lacks."""
    df = create_literal_df(spark, rows, StructType.fromDDL(schema)).repartition(
        num_partitions
    )
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_rows = [(row[0], row[1], row[2] if len(row) > 2 else "web", 7) for row in rows]
    return table(
        spark, full_rows, "doc_id long, text string, source string, n_chars long"
    )


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(ids, edges) -> dict:
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
