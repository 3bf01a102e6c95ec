"""Queries that run each operator with production settings on a full table from a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). When an operator produces files or token ids, the query reads
them back and returns checksums that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from weirhouse.llm.credentials import scan_secrets
from weirhouse.llm.decontamination import find_contamination
from weirhouse.llm.language import identify_languages, train_language_model
from weirhouse.llm.near_duplicates import near_duplicate_classes
from weirhouse.llm.packing import split_into_pieces, pack_pieces
from weirhouse.llm.repetition import evaluate_repetition
from weirhouse.llm.token_files import read_token_files, write_token_files
from weirhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from weirhouse.llm.warc import read_warc, write_warc
from weirhouse.sources.scratch import scratch_folder, stage
from weirhouse.sources.tables import TableFolder


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return near_duplicate_classes(TableFolder(spark, sf_dir)["documents"])


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(TableFolder(spark, sf_dir)["documents"])


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for credentials."""
    return scan_secrets(TableFolder(spark, sf_dir)["documents"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = TableFolder(spark, sf_dir)["documents"]
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "spans")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout set."""
    tables = TableFolder(spark, sf_dir)
    scored = score_toxicity(
        tables["documents"],
        train_without_holdout(tables["documents"], tables["labels"]),
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def train_without_holdout(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of held-out documents."""
    return train_toxicity_model(documents, labels.where(~is_held_out()))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items leaked in each document."""
    tables = TableFolder(spark, sf_dir)
    return find_contamination(tables["documents"], tables["benchmark"])


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write range-coded token files, then read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(TableFolder(spark, sf_dir)["documents"], folder, end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write WARC files, then read back each page's payload size, digest, record type and revisit target."""
    folder = scratch_folder(spark, "warc")
    write_warc(TableFolder(spark, sf_dir)["pages"], folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = split_into_pieces(TableFolder(spark, sf_dir)["documents"], end_id=1)
    staged, metrics = stage(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
    return pack_pieces(staged, metrics["rows"])
