"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.tables import create_small_dataframe

SYLLABLES = "ba ke di lo mu ra se ti no vu än çe".split()
VOCABULARY = [
    a + b + c for c in ["", *SYLLABLES] for b in ["", *SYLLABLES] for a in SYLLABLES
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two WORDS\n",
    "no break and em\x1cspace ÄÖ İ ΟΔΟΣ 漢字 😀 nul\x00inside",
    "x" * 30_000,
    "again " * 3_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=n_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add literal columns, each set to its own name, to test column name collisions."""
    return docs.withColumns({name: F.lit(name) for name in names})
