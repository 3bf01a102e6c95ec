"""Classifiers that predict a tweet's sentiment or aspect using only its cleaned text."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    element_at,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from weirhouse.functions.text import WORD_CHARACTER, map_label
from weirhouse.silver.tweets import ASPECT_NAMES, DEFAULT_ASPECT, SENTIMENT_SCORES
from weirhouse.sources import storage
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import ObservedTable

log = logging.getLogger(__name__)

# Tweets on or after this date are held out, so accuracy reflects real use: predicting on future data.
HOLDOUT_START_DATE = date(2025, 1, 1)

NUM_HASH_FEATURES = 1 << 16

_CLASSES_FILE = "classes.json"
_WEIGHTS_FOLDER = "naive_bayes"


@dataclass(frozen=True)
class ClassificationTask:
    """A silver target column, a mapping of its valid values to classes, and the class used without training data."""

    column: str
    classes: Mapping[str, str]
    fallback: str


SENTIMENT_TASK = ClassificationTask(
    "sentiment", {label: label for label in SENTIMENT_SCORES}, "neutral"
)
ASPECT_TASK = ClassificationTask("aspect", ASPECT_NAMES, DEFAULT_ASPECT)


def examples(
    tweets: DataFrame,
    task: ClassificationTask,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Assign each tweet a ``label`` and a split (``role``): 'train', 'test', or 'unlabelled' if no label is valid."""
    labelled_df = tweets.withColumn("label", map_label(task.column, task.classes))
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("event_date") < holdout_start, "train")
        .otherwise("test")
    )
    return labelled_df.select("tweet_id", split.alias("role"), "label", "clean_text")


def train(train_df: DataFrame, task: ClassificationTask, model_dir: str) -> None:
    """Train a classifier on ``label`` and ``clean_text`` and save it to a new directory.

    Naive Bayes needs only one distributed aggregation, regardless of the number of tweets.
    """
    classes = sorted(row.label for row in train_df.select("label").distinct().collect())
    if classes:
        indexed_df = _with_features(train_df).withColumn(
            "label", array_position(lit(classes), col("label")) - 1
        )
        NaiveBayes().fit(indexed_df).save(f"{model_dir}/{_WEIGHTS_FOLDER}")
    metadata = {
        "classes": classes,
        "fallback": task.fallback,
        "chance": 1 / len(set(task.classes.values())),
    }
    storage.write_text(
        train_df.sparkSession, f"{model_dir}/{_CLASSES_FILE}", json.dumps(metadata)
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Score ``clean_text`` with the saved model, adding ``predicted`` and ``confidence`` columns."""
    metadata = json.loads(
        storage.read_text(df.sparkSession, f"{model_dir}/{_CLASSES_FILE}")
    )
    if not metadata["classes"]:
        return df.withColumns(
            {
                "predicted": lit(metadata["fallback"]),
                "confidence": lit(metadata["chance"]),
            }
        )
    model = (
        NaiveBayesModel.load(f"{model_dir}/{_WEIGHTS_FOLDER}")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    scored_df = model.transform(_with_features(df)).withColumn(
        "probability", vector_to_array("probability")
    )
    max_probability = array_max("probability")
    predicted = element_at(
        lit(metadata["classes"]),
        array_position("probability", max_probability).cast("int"),
    )
    return scored_df.select(
        *df.columns, predicted.alias("predicted"), max_probability.alias("confidence")
    )


def train_and_predict(
    tweets: DataFrame, task: ClassificationTask, model_dir: str
) -> ObservedTable:
    """Train on labelled tweets before the holdout date, then score all tweets with the saved model.

    The metrics report holdout accuracy, both overall ('all') and per class.
    """
    examples_df = stage(examples(tweets, task)).table
    train(examples_df.where(col("role") == "train"), task, model_dir)

    def accuracy(condition: Column) -> Column:
        return avg(
            when(
                (col("role") == "test") & condition,
                (col("predicted") == col("label")).cast("double"),
            )
        )

    class_accuracy = {
        name: accuracy(col("label") == name) for name in task.classes.values()
    }
    result = stage(
        predict(examples_df, model_dir).drop("clean_text"),
        all=accuracy(lit(True)),
        **class_accuracy,
    )
    log.info("held-out accuracy of the %s model: %s", task.column, result.metrics)
    return result


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed 1- to 3-gram features. Longer n-grams distinguish 'not bad' from 'bad' in either language."""

    def extend_ngrams(ngram_col: str, n: int) -> Column:
        return zip_with(
            ngram_col,
            F.slice("words", n, size("words")),
            lambda ngram, word: F.hash(ngram, word),
        )

    words = regexp_extract_all(lower("clean_text"), lit(f"{WORD_CHARACTER}+"), 0)
    terms_df = (
        df.withColumn("words", transform(words, lambda word: F.hash(word)))
        .withColumn("pairs", extend_ngrams("words", 2))
        .withColumn("terms", concat("words", "pairs", extend_ngrams("pairs", 3)))
    )
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(terms_df)
