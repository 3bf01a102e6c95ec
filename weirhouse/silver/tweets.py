"""Flatten and deduplicate tweets and normalize their labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_add

from weirhouse.functions.dates import parse_iso_timestamp, to_utc_date
from weirhouse.functions.text import (
    clean_text,
    normalize_label,
    empty_if_null,
    map_label,
)
from weirhouse.operators.dedupe import KeepFirst, first_per_key

# A record's position in the source files. Deduplication keeps the record with the lowest key for each tweet.
RECORD_KEY = ("source_file", "record_no")

# Map the feed's sentiment labels to scores and its Indonesian aspect labels to English.
SENTIMENT_SCORES = {"positive": 1, "neutral": 0, "negative": -1}
ASPECT_NAMES = {
    "kualitas": "Quality",
    "pengiriman": "Delivery",
    "harga": "Price",
    "layanan": "Service",
    "durabilitas": "Durability",
    "umum": "General",
}
DEFAULT_ASPECT = "General"


def deduplicate_records(tweets: DataFrame) -> DataFrame:
    """Deduplicate raw tweets by ``RECORD_KEY`` to remove redelivered records."""
    return tweets.dropDuplicates(list(RECORD_KEY))


def clean_tweets(tweets: DataFrame, keep_first: KeepFirst = first_per_key) -> DataFrame:
    """Return one flattened row per tweet id from its first collected record; tweets without an id share the id ''."""
    return enrich_tweets(first_record_per_tweet(tweets, keep_first))


def first_record_per_tweet(
    tweets: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    """Return the first record of each tweet, flattened and with ``event_date`` added.

    The timestamp is parsed before deduplication; otherwise Spark would inline the parsing expression
    into every downstream date filter.
    """
    return keep_first(_flatten(tweets), ["tweet_id"], RECORD_KEY).withColumn(
        "event_date", to_utc_date("created_at")
    )


def enrich_tweets(tweets: DataFrame) -> DataFrame:
    """Add normalized labels, sentiment score, engagement and cleaned text to ``first_record_per_tweet`` output."""
    normalized = tweets.withColumns(
        {"sentiment": normalize_label("sentiment"), "aspect": normalize_label("aspect")}
    )
    return normalized.select(
        "tweet_id",
        "created_at",
        "event_date",
        "lang",
        "source",
        "screen_name",
        "user_name",
        "followers_count",
        "verified",
        "favorite_count",
        "retweet_count",
        try_add("favorite_count", "retweet_count").alias("engagement_total"),
        "sentiment",
        map_label("sentiment", SENTIMENT_SCORES, 0)
        .cast("bigint")
        .alias("sentiment_score"),
        "aspect",
        map_label("aspect", ASPECT_NAMES, DEFAULT_ASPECT).alias("aspect_en"),
        "product_name",
        "category",
        "subcategory",
        "product_bias",
        "is_spike",
        "text",
        clean_text("text").alias("clean_text"),
        *RECORD_KEY,
    )


def _flatten(tweets: DataFrame) -> DataFrame:
    def fill_null(field: str, default: int | bool) -> Column:
        return coalesce(field, lit(default))

    return tweets.select(
        *RECORD_KEY,
        empty_if_null("id_str").alias("tweet_id"),
        parse_iso_timestamp(col("created_at")).alias("created_at"),
        "text",
        "lang",
        "source",
        fill_null("favorite_count", 0).alias("favorite_count"),
        fill_null("retweet_count", 0).alias("retweet_count"),
        "user_info.screen_name",
        col("user_info.name").alias("user_name"),
        fill_null("user_info.followers_count", 0).alias("followers_count"),
        fill_null("user_info.verified", False).alias("verified"),
        "meta.sentiment",
        "meta.aspect",
        col("meta.product").alias("product_name"),
        "meta.category",
        "meta.subcategory",
        "meta.product_bias",
        fill_null("meta.spike", False).alias("is_spike"),
    )
