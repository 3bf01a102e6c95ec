"""Tests for invoice assembly, invoice rendering and the product catalog."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import export, make_files_df, collect_sorted_tuples
from weirhouse.errors import MissingInputError
from weirhouse.invoicing import assemble, catalog, parties, printing, queries
from weirhouse.invoicing.staged import invoices_from_staging
from weirhouse.silver.invoices import invoice_headers, invoice_lines
from weirhouse.sources.files import write_files
from weirhouse.sources.lake import Layer

HEADER_COLUMNS = (
    "salesorderid onlineorderflag customerid accountnumber purchaseordernumber orderdate duedate shipdate"
    " subtotal taxamt freight totaldue territoryid shipmethodid salespersonid billtoaddressid"
)


@pytest.fixture
def raw(spark):
    dates = ("03/17/2024", "2024-04-01", None)
    totals = ("1,800", "1", "2", "1803")
    order = ("7", "False", "42", "AC-42", "PO-1", *dates, *totals, "1", "2", "3", "4")
    files = {
        "exports/shipmethod/a.csv": b"id,name\n2,Ferry",
        "exports/person/a.csv": b"id,firstname,lastname\n3,Ada,Reed",
        "exports/address/a.csv": b"id,addressline1,city\n4,1 Quay,Ely",
    }
    return {
        "salesorderheader": export(
            spark, HEADER_COLUMNS, order, ("8", "TRUE", *order[2:])
        ),
        "salesorderdetail": export(
            spark,
            "salesorderid productid orderqty unitprice unitpricediscount",
            ("7", "1", "2", "tbd", "0.1"),
        ),
        "product": export(
            spark,
            "productid name productnumber listprice finishedgoodsflag productsubcategoryid",
            ("1", "Long Oar, XL", "LO-1", "1,000", "True", "1.0"),
            ("2", "Rivet", "RI-1", "1", "False", None),
            ("3", " ", "NO-1", "1", "True", "1"),
        ),
        "productsubcategory": export(
            spark, "productsubcategoryid productcategoryid name", ("1", "9", "sea oars")
        ),
        "productcategory": export(spark, "productcategoryid name"),
        "salesterritory": export(spark, "territoryid name", ("1", "Fens")),
        "salescustomer": export(spark, "customerid personid storeid"),
        "source_files": make_files_df(spark, files),
    }


def to_raw_pages(rendered_df):
    return rendered_df.select(
        lit("printed.pdf").alias("source_file"), col("row_no").alias("page_no"), "text"
    )


def test_rendered_page_round_trips_to_source_order(raw):
    pages_df = to_raw_pages(printing.render_pages(raw))
    assert "Customer #42  (Acct AC-42)\n1 Quay\nEly" in pages_df.first().text
    dates = (date(2024, 3, 17), date(2024, 4, 1), None)
    totals = (1800, 1, 2, 1803)
    assert collect_sorted_tuples(invoice_headers(pages_df)) == [
        (
            "printed.pdf",
            1,
            7,
            "PO-1",
            *dates,
            "Ferry",
            "Fens",
            "Ada Reed",
            *totals,
            False,
            42,
            "AC-42",
            1,
        )
    ]
    line_item = ("Long Oar, XL", "LO-1", 2, 1000, Decimal("0.1"), 1800)
    assert collect_sorted_tuples(invoice_lines(pages_df)) == [
        ("printed.pdf", 1, 7, 1, *line_item)
    ]


def test_sample_pages_parse_identically_with_and_without_addresses(spark, data_dir):
    no_address_df = queries.invoice_round_trip(spark, data_dir)
    assert collect_sorted_tuples(
        printing.parse_rendered_pages(queries.invoice_page_text(spark, data_dir)),
        *no_address_df.columns,
    ) == collect_sorted_tuples(no_address_df)
    assert (
        no_address_df.dropna(subset=["customer_id", "territory"]).count()
        > 0.8 * no_address_df.count()
    )


def test_invoices_use_latest_staged_exports_even_if_malformed(spark, tmp_path, caplog):
    def stage_exports(folder, **contents):
        files = {
            f"{name.partition('_')[0]}/{name}.csv": content
            for name, content in contents.items()
        }
        write_files(make_files_df(spark, files), str(tmp_path / folder))
        return str(tmp_path / folder)

    # Synthetic malformed input: a byte order mark, fully quoted records, invalid UTF-8, and blank, short and long rows.
    header = HEADER_COLUMNS.replace(" ", ",").encode()
    required_exports = {
        "salesorderheader_202502010000": b'\xef\xbb\xbf"%s"\r\n"7, False"\r\n" , "\r\n"8,false"\r\n'
        % header,
        "salesorderheader_202501010000": header,
        "product_202501010000": b'ID,Product Name,SKU,Price\n1,"Oar\xff, long",LO-1,5,extra\n\n',
    }
    detail_csv = b"Sales_Order_ID,productid,orderqty,unitprice,unitpricediscount\n7,1,2\n 7,1,3,1,0\n"
    invoices_df = invoices_from_staging(
        spark,
        stage_exports(
            "all", **required_exports, salesorderdetail_202501010000=detail_csv
        ),
    )
    assert collect_sorted_tuples(invoices_df, "salesorderid", "name", "line_total") == [
        ("7", "Oar\ufffd, long", 10),
        ("8", None, None),
    ]

    incomplete_dir = stage_exports(
        "few",
        **required_exports,
        product_202502010000=b"",
        salesterritory_202501010000=b"",
    )
    assert (
        collect_sorted_tuples(
            invoices_from_staging(spark, incomplete_dir), "territory", "name"
        )
        == [("", None)] * 2
    )
    assert "salesorderdetail is missing" in caplog.text
    with pytest.raises(MissingInputError, match="no order"):
        invoices_from_staging(
            spark,
            stage_exports(
                "none", **required_exports, salesorderheader_202503010000=header
            ),
        )
    with pytest.raises(MissingInputError, match="salesorderheader"):
        invoices_from_staging(spark, stage_exports("bare", product_202501010000=b"id"))


def test_every_page_contains_its_line_items_in_order(spark, data_dir):
    expected = {}
    for row_no, _, rendered_line in collect_sorted_tuples(
        queries.invoice_print_lines(spark, data_dir)
    ):
        expected[row_no] = f"{expected.get(row_no, '')}\n{rendered_line}"
    pages = dict(
        collect_sorted_tuples(
            queries.invoice_page_text(spark, data_dir), "row_no", "text"
        )
    )
    assert expected.keys() < pages.keys()
    for row_no, text in pages.items():
        assert f"{printing.TABLE_HEADER}{expected.get(row_no, '')}\nSubtotal" in text


def test_online_flag_filters_orders_and_raises_if_none_match(spark, raw, tmp_path):
    target = Layer(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="maybe"):
        assemble.write_invoices(raw, target, "maybe")
    assert assemble.write_invoices(raw, target, " True") == {
        "invoices": {"rows": 1, "lines": 0}
    }
    assert collect_sorted_tuples(target["invoices"], "salesorderid", "lines") == [
        ("8", [])
    ]


def test_unsellable_products_are_kept_only_on_request(raw):
    sellable_catalog = catalog.build_catalog(raw)
    full_catalog = catalog.build_catalog(raw, keep_unsellable=True)
    assert sellable_catalog.metrics == {"rows": 3, "kept": 1, "skipped": 2}
    assert collect_sorted_tuples(full_catalog.table) == [
        (1, "Long Oar, XL", "Unknown", "sea oars", "Long Oar", "SeaOars"),
        (2, "Rivet", "Unknown", "Unknown", "Rivet", "Unknown"),
    ]


def test_exports_support_column_aliases_and_explicit_line_totals(spark, raw):
    columns = "Order_ID productid Quantity unit_price Discount LineTotal"
    raw["salesorderdetail"] = export(
        spark,
        columns,
        ("7", "1", "2", None, "0", "9.5"),
        ("7", "1", "2", None, "0", ""),
    )
    raw["product"] = export(
        spark, "id name ProductName sku price", ("1", " ", "Oar", "LO-1", "5")
    )
    lines = assemble.assemble_invoices(raw).first().lines
    assert lines == [
        ("Oar", "LO-1", 2, 5, 0, Decimal("9.5")),
        ("Oar", "LO-1", 2, 5, 0, 10),
    ]
    with pytest.raises(MissingInputError, match="listprice"):
        assemble.assemble_invoices({**raw, "product": raw["product"].drop("price")})


def test_addresses_omit_unresolved_state_ids(spark):
    files_df = make_files_df(
        spark,
        {
            "exports/address/a.csv": b"id,city,state\n1,Ely,7\n2,Ely,8",
            "exports/stateprovince/a.csv": b"id,code,name\n7,,Fenland",
        },
    )
    assert collect_sorted_tuples(parties.build_address_blocks(files_df)) == [
        ("1", ["Ely"]),
        ("2", ["Ely"]),
    ]
    assert collect_sorted_tuples(
        parties.build_address_blocks(files_df, resolve_states=True)
    ) == [("1", ["Ely, Fenland"]), ("2", ["Ely"])]
