"""Edge-case and malformed rows for the tests. All records and their defects are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EARLY = datetime(2024, 6, 1, tzinfo=UTC)
LATE = datetime(2025, 3, 1, tzinfo=UTC)
INVOICE_TABLE_HEADER = "Product Product No. Qty Unit Price Disc Line Total"


def _rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def make_tweet(
    id_str: str | None,
    source_file: str = "tweets_2024-03-01_90.json",
    record_no: int = 1,
    **fields,
) -> dict:
    """Build a raw tweet record with default values."""
    position = {"source_file": source_file, "record_no": record_no}
    return {
        **position,
        "id_str": id_str,
        "created_at": "2024-03-01T10:00:00Z",
        **fields,
    }


def page(
    text: str | None,
    source_file: str = "invoices_2024-05_90.pdf",
    page_no: int = 1,
    modified_at=EARLY,
) -> dict:
    """Build a record for an extracted PDF page."""
    return {
        "source_file": source_file,
        "page_no": page_no,
        "text": text,
        "modified_at": modified_at,
    }


def invoice(
    order_id: int | str,
    *line_items: str,
    head: str = "Order date: 2024-05-02",
    foot: str = "Subtotal $9.00",
) -> str:
    """Build the text of an invoice page."""
    return "\n".join(
        [f"Invoice #: SO{order_id}", head, INVOICE_TABLE_HEADER, *line_items, foot]
    )


_EXPORTS = {
    "salesorderheader": _rows(
        "salesorderid orderdate onlineorderflag customerid territoryid subtotal accountnumber ordernote modifieddate",
        (
            "900001",
            "2024-12-31 23:59:59.999999",
            "\xa0TRUE\t",
            "9e5",
            "1",
            "1e2",
            None,
            'a "b",\r\nc\\',
            "2024-12-31",
        ),
        (
            " 900001.0 ",
            "2025-01-01",
            "False",
            "900000",
            " 1 ",
            "1,204.50",
            "AC-1",
            " padded ",
            "2025-01-02",
        ),
        (
            "900002",
            "2025-01-01T00:00:00",
            "t",
            "nobody",
            None,
            "NaN",
            None,
            "",
            "2024-12-30",
        ),
        (
            "900003",
            "03/17/2024",
            " false ",
            "900001.0",
            "2",
            "-0.00005",
            "",
            "lone\rreturn",
            "2024-03-17",
        ),
        (
            "900004",
            "2024-02-30",
            "true",
            "900002",
            "99",
            "99999999999999.99995",
            None,
            "#first",
            None,
        ),
        (
            "900005",
            "2024-11-05",
            "true",
            "900002",
            None,
            "\t5",
            None,
            "\\",
            "2025-02-01",
        ),
        ("900006", "2024-11-05 25:00:00", "false", "", None, None, None, '"', "soon"),
        ("tbd", "2024-03-01", "true", "900000", None, "5", None, None, "2024-03-01"),
        ("2.5", "2024-03-02", "false", "900000", None, "6", None, None, "2024-03-02"),
        ("", "2024-03-02", "true", "900000", None, "7", None, None, "2024-03-02"),
    ),
    "salesorderdetail": _rows(
        "salesorderid salesorderdetailid orderqty productid unitprice unitpricediscount modifieddate",
        (
            "900001",
            "9223372036854775807",
            "1",
            "9001",
            "0.0001",
            "0.5001",
            "2024-12-31",
        ),
        (
            "900001",
            "9223372036854775808",
            "-3",
            "9001.0",
            "0.0001",
            "0.5",
            "2024-12-31",
        ),
        ("900001", "90003", "9000000000000", "9002", "999.99", "N/A", "2025-01-03"),
        ("900001", "90003.00", "2", "9002", "1", "0", "2024-12-31"),
        ("900002", "90004", "2.5", "junk", "5e-02", "1", "2024-12-30"),
        ("900003", "90005", "-2.9", "9003", "tbd", "0.125", "2024-03-17"),
        ("900003", "90006", "1,200", "77777", "-0.004", "0.135", "2024-03-17"),
        ("900003", "90007", "1", " 9004 ", "1234.505", "-0.001", "2024-03-17"),
        ("900004", "90008", "1", "9001", "10", "0", "2024-03-17"),
        ("900005", "90009", None, "9005", None, None, "2024-11-05"),
        ("999999", "90010", "1", "9001", "10", "0", "2024-03-17"),
        ("tbd", "90011", "1", "9001", "10", "0", "2024-03-17"),
        ("", "90012", "1", "9001", "10", "0", "2024-03-17"),
        *[
            ("900006", str(91000 + n), "1", "9001", "2", "0", "2024-11-05")
            for n in range(31)
        ],
    ),
    "salescustomer": _rows(
        "customerid personid storeid territoryid",
        ("900000", "1.0", "902", "99"),
        ("900001", None, "NULL", "1"),
        ("900001.0", "77001", None, "2"),
        ("900002", "x", "77002", None),
        ("-1", None, None, "x"),
        ("unknown", "3", None, "1"),
    ),
    "product": _rows(
        "productid name productnumber finishedgoodsflag standardcost listprice productsubcategoryid modifieddate",
        ("9001", " Ünïcode Oar\xa0", "ZZ-1", "YES", "1", "2", "91", "2023-05-01"),
        ("9001", "Later Oar", "ZZ-1", "1", "1.00004", "2", "91.0", "2024-02-01"),
        ("9001", "Later Oar", "ZZ-1", "1", None, "2", "92", "2024-03-01"),
        ("9001", "Later Oar, XL, red", "ZZ-1", "true", "N/A", "3", "92", "2024-03-01"),
        ("9002", "üNÏCODE OAR", "ZZ-2", "True", None, None, "x", "2024-01-01 00:00:00"),
        (
            "9003",
            "Unknown",
            "ZZ-2",
            "True",
            "5",
            "1,000.5",
            "93",
            "2023-12-31 23:59:59",
        ),
        ("9004", "\N{CANOE}" * 39, "NA", "True", "5", "6", None, None),
        ("9005", "  ", "", "t", "5", "6", "91", "2023-01-01"),
        ("-1", "n" * 300, "ZZ-3", "True", "5", "6", "91", "2023-01-01"),
        ("none", "Idless Oar", "ZZ-4", "True", "5", "6", "91", "2023-01-01"),
    ),
    "productinventory": _rows(
        "productid locationid quantity modifieddate",
        ("9001", "91", "-4", "2024-12-31 23:00:00"),
        ("9001.0", " 91 ", "7", "2024-12-31"),
        ("9001", "91", "8", "2025-06-29 12:00:00"),
        ("x", "91", "many", "2021-01-01"),
        ("y", "91", "1", None),
        ("9002", "z", None, "1999-12-31"),
    ),
    "productsubcategory": _rows(
        "productsubcategoryid productcategoryid name",
        ("91", "91", "sit-on\xa0TOP  kayaks-"),
        ("92", "404", "N/A"),
        ("93", "92", " "),
        ("x", "x", "Idless"),
    ),
    "productcategory": _rows(
        "productcategoryid name",
        ("91", "Oars"),
        ("91", " "),
        ("92", "Unknown"),
        ("x", "Idless"),
    ),
    "salesterritory": _rows(
        "territoryid name countryregioncode territorygroup",
        ("x", "Idless", "X" * 11, "Unknown"),
    ),
    "stocklocation": _rows(
        "locationid name costrate", ("91", "Unknown", "-1234567.5"), ("x", None, "0.5")
    ),
}

_TWEETS = [
    make_tweet(id_str, record_no=record_no, **fields)
    for record_no, (id_str, fields) in enumerate(
        [
            ("t0", {"meta": {"sentiment": "\xa0NEGATIVE", "aspect": "Harga "}}),
            ("t1", {"created_at": "2025-01-01T03:00:00+07:00"}),
            (
                "t2",
                {
                    "created_at": "2024-12-31T23:30:00.1234567-23:59",
                    "meta": {"product": "ünïcode oar"},
                },
            ),
            (
                "t3",
                {
                    "created_at": "2024-03-10T02:30:00",
                    "meta": {"product": "unknown"},
                    "lang": "",
                    "source": "",
                },
            ),
            ("t4", {"created_at": "2024-02-30T00:00:00Z", "meta": {}, "user_info": {}}),
            (
                "t5",
                {
                    "created_at": " 2024-03-01T10:00:00Z",
                    "text": "@ahttp://x.y z#1 ht#tp://a ⭐\ufe0f\u200d x@é_1!",
                },
            ),
            (
                "t6",
                {
                    "user_info": {"screen_name": "Unknown", "verified": True},
                    "lang": "Unknown",
                    "text": "@zed",
                },
            ),
            (
                "t7",
                {
                    "user_info": {"screen_name": "unknown"},
                    "text": "@ZED @zed @unknown\u2003\x85http://",
                },
            ),
            (
                "t8",
                {
                    "user_info": {"screen_name": "Zed", "verified": True},
                    "meta": {"product": " "},
                },
            ),
            (
                "t9",
                {
                    "user_info": {"screen_name": "zed"},
                    "meta": {"product": "Idless Oar"},
                    "text": "@Unknown",
                },
            ),
            ("ta", {"user_info": {"screen_name": ""}, "favorite_count": -2}),
            ("tb", {"user_info": {"screen_name": "\N{CANOE}"}}),
            ("t" * 40, {"user_info": {"screen_name": "ｚ"}}),
            ("", {"text": "no id"}),
            (None, {"text": "no id either"}),
        ],
        start=1,
    )
] + [
    make_tweet(
        "t8",
        "tweets_2025-02-01_90.json",
        user_info={"screen_name": "Other"},
        favorite_count=9,
    )
] * 2

_PAGES = [
    page(text, page_no=page_no)
    for page_no, text in enumerate(
        [
            invoice(
                900001,
                "Oar ZZ-2 2 $1,000.005 12% $1,760.00005",
                "Idless ZZ-4 1 $,.5 - $1.0",
            ),
            invoice(900003, "Old ZZ-1 1 $1.00 - $1.00", "Older ZZ-1 1 $1.00 - $1.00"),
            invoice(
                "9" * 20,
                "Big ZZ-1 1 $1.00 - $1.00",
                head="Customer #" + "9" * 20 + "(Acct  )",
            ),
            invoice(
                900010,
                "\xa0Two  spaces\rname\u2003ZZ-1\t"
                + "9" * 20
                + " $"
                + "9" * 20
                + ".0 "
                + "9" * 20
                + "% $2.00\r",
                "ZZ-1 1 $1.00 - $1.00",
                " ZZ-1 1 $1.00 - $1.00",
                "Product No. ZZ-1 1 $1.00 - $1.00",
                "a 1 $1.00 - $1.00 b ZZ-1 2 $3.00 - $6.00",
                " Subtotal ZZ-1 1 $1.00 - $1.00",
                "... additional line items truncated ...",
                head="Order date:\n\xa02024-06-01 Due date: 2024-13-01 Due date: 2024-01-01\nShip via:\r\n Ferry \r",
                foot="SalesTax $1.00 Tax\n$2.00\nTerritory:  ",
            ),
            "Invoice #:SO900011\nOrder date: 2024-06-01\nSubtotal $1.00\nOar ZZ-1 1 $1.00 - $1.00",
            "invoice #: SO900012",
            None,
        ],
        start=1,
    )
] + [page(invoice(900003), "invoices_2025-02_90.pdf", modified_at=LATE)] * 2

_RECORD = json.dumps(
    {
        "id_str": "f1",
        "text": "line\u2028break \N{CANOE}",
        "user": None,
        "_meta": {"aspect": "umum"},
    }
)

_FILES = {
    "exports/store/store_999901010000.csv": b'ID,Name\n77002,\n 902.0 ,"Two\r\nLines, ""Ltd"""\n,\n\n\xff\xfe,x,y',
    "exports/person/person_9999.csv": b'\xef\xbb\xbf"id,First Name,last_name"\r\n"77001,""A, b"",C",extra\r\n""',
    "exports/address/deep/a.csv": "id,state,zip,city\n77,12,\xa01,\n78,,,\n79,QX,,Ely\n ,x,y,z".encode(),
    "exports/currency/currency_1.csv": b"",
    "exports/currency/sub/currency_9.csv": b"a\nb",
    "exports/creditcard/creditcard_.csv": b"\n",
    "exports/customer/customer_1.csv": b'a\n"b\nc"\n\xe2\nd',
    "exports/Store/Store_1.csv": b"only,header\n",
    "exports/specialoffer/z.csv": b'\n MinQty ,description\r\n\r\n7.0\n,\n2.5,"N/A"\n1e1," a,\n""b"" "',
    "catalog/z.csv": "Product,Name,Kategori\nx, N/A ,\xa0\ny,\t,a\n\nz,Oar".encode(),
    "catalog/nameless.csv": b"id\n1",
    "catalog/empty.csv": b"",
    "social/tweets_a.json": f"[{_RECORD}, {{}}]\n".encode(),
    "social/tweets_b.json": f"[{_RECORD}] trailing".encode(),
    "social/tweets_c.json": _RECORD.encode(),
    "social/tweets_d.json": f"[{_RECORD},".encode(),
    "social/tweets_e.ndjson": "\n".join(
        [
            f"{_RECORD}\r",
            " ",
            _RECORD[:-1],
            "[]",
            "{'id_str': 'x'}",
            _RECORD + _RECORD,
            "{}",
        ]
    ).encode(),
    "social/tweets_f.ndjson": b'{"id_str":"1"},"x":1\n{"id_str":"2"},{}\n{"id_str":"3"}]\nnull\n5\n{"id_str":"4"}',
    "social/tweets_g.json": b'[{"id_str":"1"}],["x"]',
    "upload/a_123456789012_123456789012.Csv": b"1",
    "upload/a_1234567890123.csv": b"2",
    "upload/x y/100%.tar.JSON": b"3",
    "upload/_hidden.pdf": b"4",
    "upload/dot.csv/file": b"5",
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, prepending the edge-case rows, which get the highest ``row_no`` values."""
    edge_cases_by_table = {
        **{
            name: [{**row, "row_no": 10**6 + n} for n, row in enumerate(rows)]
            for name, rows in _EXPORTS.items()
        },
        "tweets": _TWEETS,
        "invoice_pages": _PAGES,
        "invoice_pdfs": [],
        "source_files": [
            {"path": path, "modified_at": LATE, "content": content}
            for path, content in _FILES.items()
        ],
    }
    for name, rows in edge_cases_by_table.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables(
            [pa.Table.from_pylist(rows[::-1], sample.schema), sample]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
