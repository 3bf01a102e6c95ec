"""Shared sample data and helpers for the training-data operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from weirhouse.llm.tokens import default_vocabulary_path
from weirhouse.sources.tables import create_local_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "score",
    "kept",
    "spans",
    "start",
    "length",
    "offset",
    "count",
    "class_id",
    "goes",
    "ids",
    "digest",
    "size",
    "payload",
    "block",
    "part",
    "window",
    "redacted",
    "text_hash",
    "toxic",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words in which word trigrams are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


# Null, empty, blank, very long and non-ASCII texts; a duplicate row; a duplicate id with different texts; null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, random_text(4, 120_000)),
    (5, "\N{CANOE} é\u00a0日本語 \x00 ok"),
    (6, random_text(6, 60)),
    (6, random_text(6, 60)),
    (7, random_text(70, 60)),
    (7, random_text(71, 60)),
    (None, random_text(8, 60)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text``, followed by columns with conflicting names."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Append a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def normalize_rows(rows: Iterable[tuple]) -> list[str]:
    """Convert rows to a sorted list of strings for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary_path())


def reference_token_ids(text: str | None, end_id: int) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append ``end_id``."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
