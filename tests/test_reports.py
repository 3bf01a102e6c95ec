"""Tests for reports, using small models with hand-calculated expected results."""

from datetime import date

from tests.support import records, collect_sorted_tuples
from weirhouse.gold.dimensions import SENTIMENT_KEYS
from weirhouse.model.schema import MODEL
from weirhouse.reports import cross_fact, trends


def model(spark, **tables):
    return {
        name: records(spark, MODEL[name].schema.toDDL(), rows)
        for name, rows in tables.items()
    }


def make_sale(amount, **keys):
    return {"line_total": amount, **keys}


def tweets(count, label, **keys):
    score = {"positive": 1, "neutral": 0, "negative": -1}[label]
    return [
        {
            "sentiment_key": SENTIMENT_KEYS[label],
            "sentiment_score": score,
            "tweet_count": 1,
            **keys,
        }
    ] * count


def test_category_quadrants_use_inclusive_median_threshold(spark):
    # Revenues 10, 20, 20, 40 have a median of 20; sentiment scores 1, -1, 1, 0 have a median of 0.5.
    facts = {
        "a": (10, "positive"),
        "b": (20, "negative"),
        "c": (20, "positive"),
        "d": (40, "neutral"),
        "e": (99, None),
    }
    keyed_facts = list(enumerate(facts.values()))
    tables = model(
        spark,
        dim_product=[
            {"product_key": key, "category": name} for key, name in enumerate(facts)
        ],
        fact_sales=[
            make_sale(amount, product_key=key) for key, (amount, _) in keyed_facts
        ],
        fact_sentiment=[
            tweets(1, label, product_key=key)[0]
            for key, (_, label) in keyed_facts
            if label
        ],
    )
    quadrants = dict(
        collect_sorted_tuples(
            cross_fact.category_quadrants(tables), "category", "quadrant"
        )
    )
    assert quadrants == {
        "a": "niche",
        "b": "at_risk",
        "c": "champion",
        "d": "at_risk",
        "e": None,
    }


def test_rolling_metrics_use_calendar_days_across_date_gaps(spark):
    amounts = {
        20240101: 1,
        20240107: 10,
        20240108: 100,
        20240130: 1000,
        20240131: 10_000,
    }
    tables = model(
        spark,
        dim_product=[{"product_key": 1, "category": "Oars"}],
        fact_sales=[
            make_sale(amount, product_key=1, date_key=date_key)
            for date_key, amount in amounts.items()
        ],
        fact_sentiment=tweets(1, "negative", product_key=1, date_key=20240101)
        + tweets(3, "positive", product_key=1, date_key=20240108),
    )
    daily_df = trends.daily_revenue_and_sentiment(tables)
    assert collect_sorted_tuples(
        daily_df, "full_date", "revenue_7d", "revenue_30d", "sentiment_30d"
    ) == [
        (date(2024, 1, 1), 1, 1, -1.0),
        (date(2024, 1, 7), 11, 11, -1.0),
        (date(2024, 1, 8), 110, 111, 0.5),
        (date(2024, 1, 30), 1000, 1111, 0.5),
        (date(2024, 1, 31), 11_000, 11_110, 1.0),
    ]
