"""Small test corpora. All text is synthetic, with words generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne", "ish", "ba", "dor", "el")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB\u00a0c\x00d \U0001f600\x1c",
    "\n\n\n",
    "x" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "id key count score size row token source_size n_words kept rule target fingerprint carried_0 a.b".split()


def random_text(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_changes):
        tokens[position] = random_text(rng, 1) + "q"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a cached DataFrame with at most two partitions and extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).cache()


def components(nodes, edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
