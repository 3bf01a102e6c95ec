"""Tests for batch loads: atomicity, idempotency and stable surrogate keys."""

import random
from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.support import (
    export,
    records,
    collect_sorted_tuples,
)
from weirhouse.errors import ConcurrentWriteError
from weirhouse.gold.history import ProductHistory
from weirhouse.gold.window import BatchWindow
from weirhouse.model.schema import DIMENSIONS, MODEL
from weirhouse.sources.commits import TableSet
from weirhouse.warehouse import queries

DAY = date(2024, 1, 1)
WINDOW = BatchWindow("today", DAY, DAY, "today:2024-01-01", DAY)


def make_inventory_model(
    spark, *product_ids, inventory_keys=None, include_all_tables=False
):
    """Build a model with one inventory row per product, assigning surrogate keys in input order like a real build."""
    products = [
        {"product_key": key, "product_id": id_, "color": ""}
        for key, id_ in enumerate(product_ids, start=1)
    ]
    inventory_rows = [
        {
            "inv_bk": natural_key,
            "product_key": product["product_key"],
            "date_key": -1,
            "location_key": -1,
        }
        for product, natural_key in zip(
            products, inventory_keys or map(str, product_ids)
        )
    ]
    rows_by_table = {
        name: [{spec.primary_key: -1}] if name in DIMENSIONS else []
        for name, spec in MODEL.items()
        if include_all_tables
    }
    rows_by_table |= {
        "dim_product": [{"product_key": -1}, *products],
        "fact_inventory": inventory_rows,
    }
    return {
        name: records(spark, MODEL[name].schema.toDDL(), rows)
        for name, rows in rows_by_table.items()
    }


def stock_by_product_id(tables):
    return collect_sorted_tuples(
        tables["fact_inventory"].join(tables["dim_product"], "product_key"),
        "inv_bk",
        "product_id",
    )


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), {"numbers": "id bigint"})
    first_transaction = tables.begin()
    second_transaction = tables.begin()
    first_transaction.append("numbers", spark.range(1))
    second_transaction.append("numbers", spark.range(5))
    first_transaction.commit()
    with pytest.raises(ConcurrentWriteError):
        second_transaction.commit()
    assert collect_sorted_tuples(tables.current()["numbers"]) == [(0,)]


def test_compaction_preserves_rows_commit_metadata_and_earlier_snapshots(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path), {"numbers": "id bigint"})
    for number in range(5):
        transaction = tables.begin()
        assert transaction.number == number + 1
        transaction.append("numbers", spark.range(number, number + 1))
        transaction.commit(last=number)
    before = tables.current()
    tables.compact()
    after = tables.current()
    assert (
        collect_sorted_tuples(after["numbers"])
        == collect_sorted_tuples(before["numbers"])
        == [(number,) for number in range(5)]
    )
    assert (
        len(after.folders["numbers"]),
        after.notes,
        len(tables.unreferenced_folders()),
    ) == (1, {"last": 4}, 5)


def test_scd2_history_is_independent_of_load_order(spark, tmp_path, as_if_large):
    rng = random.Random(8)
    prices = {
        (rng.choice([1, 1, 2, 3]), rng.randint(1, 28)): rng.choice(["1", "2", None])
        for _ in range(70)
    }
    rows = [
        (str(id_), price, f"2024-01-{day:02d}", *[None] * 6)
        for (id_, day), price in prices.items()
    ]
    columns = "productid listprice modifieddate standardcost name productnumber color size productsubcategoryid"
    history = ProductHistory(spark, str(tmp_path))
    batches = [export(spark, columns, *rows[offset::2]) for offset in (0, 1)]
    assert (
        all(history.merge(batch_df) for batch_df in batches)
        and history.merge(batches[0]) == 0
    )

    expected = []
    for product_id in (1, 2, 3):
        observations = [
            (datetime(2024, 1, day), price)
            for (id_, day), price in sorted(prices.items())
            if id_ == product_id
        ]
        changes = [
            current
            for previous, current in zip([(None, "first"), *observations], observations)
            if previous[1] != current[1]
        ]
        for version, ((valid_from, price), (valid_to, _)) in enumerate(
            zip(changes, [*changes[1:], (None, None)]), start=1
        ):
            expected.append(
                (
                    product_id,
                    version,
                    None,
                    price and Decimal(price),
                    valid_from,
                    valid_to,
                    valid_to is None,
                )
            )
    assert collect_sorted_tuples(history.versions()) == expected
