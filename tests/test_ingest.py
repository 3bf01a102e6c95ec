"""Test ingestion on the local filesystem: extraction, channel splitting, and landing and moving staged files."""

import logging
import random

import pytest

from tests.support import (
    export,
    read_folder_contents,
    make_files_df,
    collect_sorted_tuples,
)
from weirhouse.errors import MissingInputError
from weirhouse.ingest.orders import FALLBACK_PERIOD, get_order_period, split_by_channel
from weirhouse.sources.files import move_files, write_files
from weirhouse.sources.tables import create_local_dataframe

STAGED_FILES = {
    "exports/store/store_202401010000.csv": b"id\n1\n",
    "exports/store/store_202402010000.csv": b"id\n1\n2",
    "social/tweets_1.json": b"[]",
    "documents/100% é.pdf": b"\x00\xff",
    "documents/ignored.PDF": b"x",
}


def write_staged_files(spark, folder, contents):
    write_files(make_files_df(spark, contents), str(folder))
    return str(folder)


def read_data_files(folder):
    return {
        path: content
        for path, content in read_folder_contents(folder).items()
        if not path.startswith("_")
    }


def test_split_by_channel_requires_online_flag_but_not_related_tables(
    spark, tmp_path, caplog
):
    with pytest.raises(MissingInputError, match="onlineorderflag"):
        split_by_channel(
            {"salesorderheader": export(spark, "salesorderid", ["1"])}, str(tmp_path)
        )
    headers_df = export(
        spark,
        "SalesOrderID OnlineOrderFlag",
        ("1", " TRUE"),
        ("1", "true"),
        ("1", "False"),
        ("2", "t"),
    )
    raw_tables = {
        "salesorderheader": headers_df,
        "salesorderdetail": export(spark, "note salesorderid", ("a", "1"), ("b", "2")),
    }
    with caplog.at_level(logging.WARNING):
        outputs = split_by_channel(raw_tables, str(tmp_path))
    assert "salesorderheadersalesreason" in caplog.text
    assert outputs["salesorderheader"].metrics == {"online": 2, "offline": 1}
    assert collect_sorted_tuples(
        outputs["salesorderheader"].table, "onlineorderflag"
    ) == [("false",), ("true",), ("true",)]
    assert collect_sorted_tuples(outputs["salesorderdetail"].table) == [
        (1, "a", "1", "offline"),
        (1, "a", "1", "online"),
    ]


def test_order_period_uses_fallback_when_no_date_is_parseable(spark):
    assert collect_sorted_tuples(
        get_order_period(export(spark, "orderdate", ["soon"], [None]))
    ) == [(*FALLBACK_PERIOD, None)]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="points outside"):
        write_staged_files(spark, tmp_path / "inside", {"../outside.csv": b""})


def test_move_files_is_idempotent(spark, tmp_path):
    write_staged_files(spark, tmp_path, {"new": b"new", "current": b"old"})
    uris = [f"file:{tmp_path}/{name}" for name in ("new", "current", "earlier")]
    moves_df = create_local_dataframe(
        spark, [uris], "location string, target string, displaced string"
    )
    move_files(moves_df)
    move_files(moves_df)
    assert read_folder_contents(tmp_path) == {"current": b"new", "earlier": b"old"}
