"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All stages but the last preserve the input schema;
the last returns the token ids of each piece and its position in the packed sequences. ``sf_dir`` is a
directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Null and empty texts pass the filters and are packed as a single end token; they count as duplicates of
each other, so only one is kept. Duplicate rows are removed, long texts are not truncated, extra columns
are passed through to the last stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.llm.credentials import redact_secrets
from weirhouse.llm.decontamination import drop_contaminated
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.packing import pack_documents
from weirhouse.llm.queries import train_without_holdout
from weirhouse.llm.toxicity import drop_toxic
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import TableFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, train_without_holdout(docs, TableFolder(spark, sf_dir)["labels"])
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir)["benchmark"])


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials but keep the document, since the remaining text is still useful for training."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage to read."""
    docs = TableFolder(spark, sf_dir)["documents"]
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir)).table
    return docs
