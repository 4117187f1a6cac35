"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "size rows count score spans shard slot bucket digest record row copy chunk token rule host "
    "path verdict weight target pass range n_words kept bands component_id toxic payload _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İSTANBUL Éclair ÉCLAIR éclair\u00a0no-break \U0001f600 中文 \x00 nul\x1c",
    "a b\n\n \na b\na b \n \na b\r",
    "12345 !!! #$%&|<>*",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with ids 0, 1, ... and extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return with_clashing_columns(df.coalesce(2))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id is on several rows"
    return rows_by_id
