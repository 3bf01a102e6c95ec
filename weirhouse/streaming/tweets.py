"""Streaming loads for raw tweets. Deduplication keeps the first record per tweet, with no lateness limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from weirhouse.functions.money import safe_divide
from weirhouse.functions.text import empty_if_null
from weirhouse.gold.facts import fact_sentiment
from weirhouse.operators.joins import filter_new_rows
from weirhouse.silver.tweets import RECORD_KEY, clean_tweets
from weirhouse.sources.commits import Change
from weirhouse.sources.raw import TWEET_SCHEMA
from weirhouse.streaming.sink import StreamingLoad, build_key_range_filters

_DAILY_KEY = ("event_date", "aspect_en")
_DAILY_KEY_SCHEMA = "event_date date, aspect_en string"
_DAILY_SUM_COLUMNS = ("tweets", "positive", "negative", "engagement")


def _get_new_tweets(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return silver rows for tweets with a non-empty ID that has not been loaded yet."""
    valid_df = batch_df.where(col("id_str") != "")
    existing_ids_df = existing_df.select(col("tweet_id").alias("id_str")).where(
        build_key_range_filters(valid_df, "id_str")["id_str"]
    )
    return clean_tweets(filter_new_rows(valid_df, existing_ids_df, "id_str"))


class SentimentLoad(StreamingLoad):
    """Append new tweets to the sentiment fact table. Tweets without an ID are quarantined in ``unidentified``."""

    SCHEMAS = {
        "fact_sentiment": (
            "tweet_id string, source_file string, date_key bigint, product_key bigint, aspect_key bigint,"
            " sentiment_key bigint, followers_count bigint, favorite_count bigint, retweet_count bigint,"
            " engagement_total bigint, sentiment_score bigint, tweet_count bigint"
        ),
        "unidentified": TWEET_SCHEMA,
    }
    ORDER = {"fact_sentiment": ["tweet_id"], "unidentified": RECORD_KEY}

    def __init__(self, spark: SparkSession, root: str, dim_product: DataFrame):
        super().__init__(spark, root)
        self._dimensions = {"dim_product": dim_product}

    def merge(self, batch_df: DataFrame, change: Change) -> None:
        new_tweets_df = _get_new_tweets(batch_df, change.base["fact_sentiment"])
        change.append_all(
            fact_sentiment=fact_sentiment(
                new_tweets_df, self._dimensions, "source_file"
            ),
            unidentified=batch_df.where(empty_if_null("id_str") == ""),
        )

    def facts(self) -> DataFrame:
        """Return the sentiment fact table. Tweets without a valid timestamp have a date key of -1."""
        return self.tables.current()["fact_sentiment"]


class DailySentiment(StreamingLoad):
    """Incrementally aggregate tweet counts and engagement by day and aspect. Late tweets count toward their event date."""

    SCHEMAS = {
        "counted": f"tweet_id string, {_DAILY_KEY_SCHEMA}, sentiment_score bigint, engagement_total bigint",
        "daily": f"{_DAILY_KEY_SCHEMA}, tweets bigint, positive bigint, negative bigint, engagement bigint",
    }
    ORDER = {"counted": ["tweet_id"]}

    def merge(self, batch_df: DataFrame, change: Change) -> None:
        new_tweets_df = change.append(
            "counted", _get_new_tweets(batch_df, change.base["counted"])
        ).table
        increments_df = new_tweets_df.where(col("event_date").isNotNull()).select(
            *_DAILY_KEY,
            lit(1).alias("tweets"),
            (col("sentiment_score") == 1).cast("int").alias("positive"),
            (col("sentiment_score") == -1).cast("int").alias("negative"),
            col("engagement_total").alias("engagement"),
        )
        daily_groups = (
            change.base["daily"].unionByName(increments_df).groupBy(*_DAILY_KEY)
        )
        change.replace(
            "daily",
            daily_groups.agg(*[F.sum(name).alias(name) for name in _DAILY_SUM_COLUMNS]),
        )

    def daily(self) -> DataFrame:
        """Return the daily aggregates with the average sentiment score per day and aspect."""
        avg_sentiment = safe_divide(col("positive") - col("negative"), col("tweets"))
        return self.tables.current()["daily"].withColumn("avg_sentiment", avg_sentiment)
