"""Tests for streaming loads under restarts, replays and out-of-order data."""

import hashlib
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import invoice, page, make_tweet
from tests.support import (
    with_read_counter,
    export,
    read_folder_contents,
    records,
    count_scanned_rows,
    collect_sorted_tuples,
)
from weirhouse.errors import MissingInputError
from weirhouse.silver.exports import EXPORTS
from weirhouse.sources.files import stream_files
from weirhouse.sources.raw import PAGE_SCHEMA, TWEET_SCHEMA
from weirhouse.sources.tables import create_local_dataframe
from weirhouse.streaming.bronze import BronzeIngest
from weirhouse.streaming.inputs import read_raw_stream
from weirhouse.streaming.sales import InvoiceSales, OnlineSales
from weirhouse.streaming.sink import StreamingLoad, build_key_range_filters
from weirhouse.streaming.tweets import DailySentiment, SentimentLoad

INVOICE_LINE = "Oar ZZ-1 1 $1.00 - $1.00"
FIRST_TWEETS = [
    make_tweet("a", "1.json", 2, favorite_count=99),
    make_tweet(
        "a",
        "1.json",
        1,
        favorite_count=1,
        meta={"sentiment": "positive", "product": " OAR"},
    ),
    make_tweet("undated", "1.json", 3, created_at=None),
    make_tweet(None, "1.json", 4),
]
LATE_TWEETS = [
    make_tweet("a", "2.json", 1, favorite_count=50),
    make_tweet("undated", "2.json", 2),
    make_tweet("b", "2.json", 3, favorite_count=2),
    make_tweet("", "2.json", 4),
]


@pytest.fixture
def products(spark):
    schema = "productid bigint, productnumber string, name string, row_no bigint"
    return create_local_dataframe(spark, [(7, "ZZ-1", "Oar", 1)], schema)


def run_tweet_stream(spark, make_load, input_dir):
    """Run a new streaming query for each of two tweet batches, then a third query with no new input."""
    for tweets in (FIRST_TWEETS, LATE_TWEETS, []):
        if tweets:
            records(spark, TWEET_SCHEMA, tweets).write.mode("append").parquet(input_dir)
        stream_df = read_raw_stream(spark, input_dir, "tweets")
        make_load().start(stream_df, until_caught_up=True).awaitTermination()
    return make_load()


def test_bronze_ingests_each_file_version_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    bronze = BronzeIngest(spark, str(tmp_path / "bronze"))
    batches = [
        {"t_202401010000.csv": b"1", "notes.txt": b"2"},
        {"t_202402010000.csv": b"", "_c.csv": b"3"},
        {},
    ]
    for files in batches:
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        bronze.start(
            stream_files(spark, str(input_dir)), until_caught_up=True
        ).awaitTermination()
    expected = [
        ("_c.csv", "_c.csv", b"3"),
        ("t_202401010000.csv", "t.csv", b"1"),
        ("t_202402010000.csv", "t.csv", b""),
    ]
    assert collect_sorted_tuples(bronze.checksums()) == [
        (path, "csv", name, len(content), hashlib.sha256(content).hexdigest())
        for path, name, content in expected
    ]


def test_each_batch_is_read_once_and_output_folders_are_compacted(spark, tmp_path):
    load = SentimentLoad(
        spark,
        str(tmp_path),
        create_local_dataframe(spark, [], "product_key bigint, product_name string"),
    )
    for batch_id in range(5):
        tweets = [
            make_tweet(id_str, f"{batch_id}.json", n)
            for n, id_str in enumerate(["0", str(batch_id), None])
        ]
        batch_df, read_counter = with_read_counter(records(spark, TWEET_SCHEMA, tweets))
        load.apply(batch_df, batch_id)
        assert read_counter.value == len(tweets)
    assert collect_sorted_tuples(load.facts(), "tweet_id", "source_file") == [
        (str(n), f"{n}.json") for n in range(5)
    ]
    assert [len(folders) for folders in load.tables.current().folders.values()] == [
        2,
        2,
    ]


def test_compaction_limits_folder_count_and_key_range_filter_skips_old_data(
    spark, tmp_path
):
    class AppendOnlyLoad(StreamingLoad):
        SCHEMAS, ORDER = {"numbers": "id bigint"}, {"numbers": ["id"]}

        def merge(self, batch_df, transaction):
            transaction.append("numbers", batch_df)

    load = AppendOnlyLoad(spark, str(tmp_path))
    folder_counts = []
    for batch_id in range(32):
        batch_df = spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1)
        load.apply(batch_df, batch_id)
        folder_counts.append(len(load.tables.current().folders["numbers"]))
    stored_df = load.tables.current()["numbers"]
    assert (max(folder_counts), folder_counts[-1]) == (7, 2) and collect_sorted_tuples(
        stored_df
    ) == [(number,) for number in range(3200)]
    assert (
        count_scanned_rows(
            stored_df.where(
                build_key_range_filters(spark.range(3200, 3300), "id")["id"]
            )
        )
        == 0
    )


def test_sentiment_load_keeps_first_record_per_id_and_quarantines_missing_ids(
    spark, tmp_path
):
    dim_product_df = create_local_dataframe(
        spark, [(3, "Oar")], "product_key bigint, product_name string"
    )
    output_dir = str(tmp_path / "fact")
    load = run_tweet_stream(
        spark,
        lambda: SentimentLoad(spark, output_dir, dim_product_df),
        str(tmp_path / "in"),
    )
    assert collect_sorted_tuples(
        load.facts(),
        "tweet_id",
        "source_file",
        "date_key",
        "product_key",
        "engagement_total",
    ) == [
        ("a", "1.json", 20240301, 3, 1),
        ("b", "2.json", 20240301, -1, 2),
        ("undated", "1.json", -1, -1, 0),
    ]
    assert load.tables.current()["unidentified"].count() == 2


def test_late_tweets_update_daily_aggregates_and_replay_is_idempotent(spark, tmp_path):
    load = run_tweet_stream(
        spark,
        lambda: DailySentiment(spark, str(tmp_path / "daily")),
        str(tmp_path / "in"),
    )
    contents_before_replay = read_folder_contents(tmp_path)
    load.apply(records(spark, TWEET_SCHEMA, LATE_TWEETS), batch_id=1)
    assert read_folder_contents(tmp_path) == contents_before_replay
    assert collect_sorted_tuples(load.daily()) == [
        (date(2024, 3, 1), "General", 2, 1, 0, 3, 0.5)
    ]


def test_batch_failing_before_commit_is_loaded_exactly_once_on_restart(spark, tmp_path):
    class FailingDailySentiment(DailySentiment):
        def merge(self, batch_df, transaction):
            super().merge(batch_df, transaction)
            if transaction.number == 2:
                raise ConnectionError("outage")

    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "daily")
    for tweets in (FIRST_TWEETS, LATE_TWEETS):
        records(spark, TWEET_SCHEMA, tweets).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    stream_df = read_raw_stream(spark, input_dir, "tweets", files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="outage"):
        FailingDailySentiment(spark, output_dir).start(
            stream_df, until_caught_up=True
        ).awaitTermination()
    load = DailySentiment(spark, output_dir)
    assert collect_sorted_tuples(load.daily(), "tweets", "engagement") == [(1, 1)]
    load.start(stream_df, until_caught_up=True).awaitTermination()
    assert collect_sorted_tuples(load.daily(), "tweets", "engagement") == [(2, 3)]


def test_start_raises_when_existing_load_has_no_checkpoint(spark, tmp_path):
    load = DailySentiment(spark, str(tmp_path / "daily"))
    load.apply(records(spark, TWEET_SCHEMA, FIRST_TWEETS), batch_id=0)
    with pytest.raises(MissingInputError, match="progress"):
        load.start(read_raw_stream(spark, str(tmp_path), "tweets"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2, 1)])
def test_latest_invoice_is_kept_regardless_of_arrival_order(
    spark, tmp_path, products, order
):
    batches = [
        [
            page(invoice(1, INVOICE_LINE, INVOICE_LINE, INVOICE_LINE), "a.pdf", 1),
            page(invoice(2, INVOICE_LINE), "a.pdf", 2),
        ],
        [
            page(invoice(1, INVOICE_LINE, INVOICE_LINE), "b.pdf", 9),
            page(invoice(2), "b.pdf", 1),
            page(invoice(3, INVOICE_LINE), "b.pdf", 2),
        ],
        [page(invoice(1, INVOICE_LINE), "b.pdf", 10)] * 2,
    ]
    load = InvoiceSales(spark, str(tmp_path), products)
    for batch_id, batch_index in enumerate(order):
        load.apply(records(spark, PAGE_SCHEMA, batches[batch_index]), batch_id)
    expected = [("1-1", 10, 7), ("3-1", 2, 7)]
    assert (
        collect_sorted_tuples(
            load.lines(), "sales_line_id", "source_page", "product_id"
        )
        == expected
    )
    load.purge()
    assert (
        collect_sorted_tuples(
            load.tables.current()["lines"], "sales_line_id", "source_page", "product_id"
        )
        == expected
    )


def test_online_sales_buffers_lines_until_header_arrives_and_keeps_first_row_per_key(
    spark, tmp_path, products
):
    def make_raw_export(name, provided_columns, rows):
        missing_columns = [
            column
            for column in EXPORTS[name].columns
            if column not in provided_columns.split()
        ]
        return export(
            spark,
            " ".join([provided_columns, *missing_columns]),
            *[(*row, *[None] * len(missing_columns)) for row in rows],
        )

    batches = [
        (
            [("1", "true"), ("2", "false")],
            [("10", "1"), ("30", "3"), ("x", "3"), ("90", "9")],
        ),
        (
            [("2.0", "true"), ("1", "false")],
            [("20", "2"), ("10", "3"), ("11", "1"), ("y", "1")],
        ),
        ([("3", "true")], []),
        ([("3", "true")], [("30", "3")]),
    ]
    snapshots = []
    for batch_id, (headers, lines) in enumerate(batches):
        load = OnlineSales(spark, str(tmp_path), products)
        batch_df = load.combine(
            make_raw_export(
                "salesorderheader", "salesorderid onlineorderflag", headers
            ),
            make_raw_export(
                "salesorderdetail", "salesorderdetailid salesorderid", lines
            ),
        )
        load.apply(batch_df, batch_id)
        snapshots.append(
            collect_sorted_tuples(load.lines(), "sales_line_id", "salesorderid")
        )
    expected = [(None, 3), ("10", 1), ("11", 1), ("30", 3)]
    assert snapshots == [expected[1:2], expected[1:3], expected, expected]
