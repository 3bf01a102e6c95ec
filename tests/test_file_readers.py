"""Test the CSV, JSON and PDF readers using standard library parsers and lossless round trips."""

import base64
import csv
import io
import json
import logging
import random
import re
import zlib
from fnmatch import fnmatchcase

import pytest
from tests.support import make_files_df, read_table_rows, collect_sorted_tuples
from weirhouse.ingest import queries
from weirhouse.invoicing import queries as invoicing
from weirhouse.sources.csv_files import csv_records


def read_matching_files(data_dir, pattern):
    files = {
        row["path"]: row["content"] for row in read_table_rows(data_dir, "source_files")
    }
    return {path: files[path] for path in sorted(files) if fnmatchcase(path, pattern)}


def parse_csv(text):
    return [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]


def expected_csv_records(content):
    header, *data_rows = parse_csv(content.decode("utf-8-sig", "replace")) or [[]]
    columns = [name.strip().lower() for name in header]
    return [
        {**dict.fromkeys(columns), **dict(zip(columns, cells))} for cells in data_rows
    ]


def expected_repaired_records(content):
    rows = parse_csv(content.decode("utf-8-sig", "replace")) or [[]]
    if len(rows[0]) == 1 and "," in rows[0][0]:
        rows = [next(iter(parse_csv(cells[0])), []) for cells in rows]
    columns = [re.sub('[ _"]', "", name.strip().lower()) for name in rows[0]]
    return [
        list(zip(columns, cells + [""] * len(columns)))
        for cells in rows[1:]
        if "".join(cells).strip()
    ]


def try_parse(text, expected_type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def read_logged_rejects(spark, caplog):
    """Read the rejected records from the Parquet path reported in the log."""
    return collect_sorted_tuples(
        spark.read.parquet(re.search(r"listed in (\S+)", caplog.text)[1]),
        "path",
        "record_no",
    )


def test_csv_reader_round_trips_python_csv_output(spark):
    rng = random.Random(6)

    def random_cell():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", " ", "\\", "é", "x"], k=rng.randint(0, 4)
            )
        )

    tables = {
        f"{n}.csv": [["a", "b"], *[[random_cell(), random_cell()] for _ in range(5)]]
        for n in range(200)
    }
    tables["long.csv"] = [["a"], ['"\n,' * 100_000], ["x"] * 20_000]
    contents = {}
    for path, rows in tables.items():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        contents[path] = buffer.getvalue().encode()
    expected = [
        (path, record_no, cells)
        for path, rows in tables.items()
        for record_no, cells in enumerate(rows[1:], 1)
    ]
    assert collect_sorted_tuples(
        csv_records(make_files_df(spark, contents)), "path", "record_no", "cells"
    ) == sorted(expected)


def test_address_blocks_and_bill_to_match_row_by_row_reference(spark, data_dir):
    def read_staged(table):
        files = read_matching_files(data_dir, f"exports/{table}/*.csv")
        return [
            dict(record)
            for content in files.values()
            for record in expected_repaired_records(content)
        ]

    def first_nonblank(record, *columns):
        return next(
            (
                value
                for column in columns
                if (value := (record.get(column) or "").strip())
            ),
            "",
        )

    def index_by_id(rows, value_fn, *columns):
        return {
            parse_id(first_nonblank(row, *columns)): value_fn(row)
            for row in rows
            if parse_id(first_nonblank(row, *columns)) is not None
        }

    def parse_id(text):
        return float(text) if re.fullmatch(r"-?\d+(\.0|e\d)?", text) else None

    def format_address(record):
        state = first_nonblank(record, "stateprovinceid", "stateprovince", "state")
        city_state = ", ".join(
            filter(
                None, [first_nonblank(record, "city"), "" if state.isdigit() else state]
            )
        )
        city_line = (
            f"{city_state} {first_nonblank(record, 'postalcode', 'zip')}".strip()
        )
        return list(
            filter(
                None,
                [
                    first_nonblank(record, "addressline1"),
                    first_nonblank(record, "addressline2"),
                    city_line,
                ],
            )
        )

    def format_full_name(record):
        return " ".join(
            filter(
                None,
                [
                    first_nonblank(record, part)
                    for part in ("firstname", "middlename", "lastname")
                ],
            )
        )

    addresses = {
        first_nonblank(row, "addressid", "id"): format_address(row)
        for row in read_staged("address")
        if first_nonblank(row, "addressid", "id")
    }
    assert collect_sorted_tuples(invoicing.address_blocks(spark, data_dir)) == sorted(
        addresses.items()
    )

    id_columns = ("businessentityid", "storeid", "personid", "shipmethodid", "id")
    stores, carriers = (
        index_by_id(
            read_staged(table), lambda row: first_nonblank(row, "name"), *id_columns
        )
        for table in ("store", "shipmethod")
    )
    persons = index_by_id(read_staged("person"), format_full_name, *id_columns)
    customers = index_by_id(
        sorted(
            read_table_rows(data_dir, "salescustomer"), key=lambda row: row["row_no"]
        ),
        dict,
        "customerid",
    )

    def resolve_bill_to(order):
        customer = customers.get(parse_id(first_nonblank(order, "customerid")), {})
        account = first_nonblank(order, "accountnumber")
        fallback_name = f"Customer #{first_nonblank(order, 'customerid')}" + (
            account and f"  (Acct {account})"
        )
        return (
            order["row_no"],
            stores.get(
                parse_id(first_nonblank(customer, "storeid")),
                persons.get(
                    parse_id(first_nonblank(customer, "personid")), fallback_name
                ),
            ),
            addresses.get(first_nonblank(order, "billtoaddressid")),
            carriers.get(parse_id(first_nonblank(order, "shipmethodid")), ""),
            persons.get(parse_id(first_nonblank(order, "salespersonid")), ""),
        )

    orders = read_table_rows(data_dir, "salesorderheader")
    offline_orders = [
        order
        for order in orders
        if first_nonblank(order, "onlineorderflag").lower() == "false"
    ]
    assert collect_sorted_tuples(invoicing.invoice_bill_to(spark, data_dir)) == sorted(
        map(resolve_bill_to, offline_orders)
    )


def make_pdf(*objects: bytes) -> bytes:
    return (
        b"%PDF-1.4\n"
        + b"".join(b"%d 0 obj\n%s\nendobj\n" % pair for pair in enumerate(objects, 1))
        + b"%%EOF"
    )


def make_pdf_stream(data: bytes, filters: bytes = b"") -> bytes:
    return b"<< %s /Length %d >>\nstream\n%s\nendstream" % (filters, len(data), data)
