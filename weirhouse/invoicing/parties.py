"""Resolve invoice addressees, carriers and salespeople from staged exports with varying column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    when,
)

from weirhouse.functions.text import concat_non_empty, null_if_empty, empty_if_null
from weirhouse.ingest.readers import repaired_records
from weirhouse.invoicing.assemble import OFFLINE_FLAG, select_invoice_orders
from weirhouse.invoicing.cells import current, select_trimmed_columns, cast_integers
from weirhouse.operators.dedupe import last_per_key
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.csv_files import first_filled
from weirhouse.sources.tables import Tables

# Candidate header names (after repair) for each field, in priority order.
ADDRESS_HEADERS = {
    "address_id": ("addressid", "id"),
    "line1": ("addressline1",),
    "line2": ("addressline2",),
    "city": ("city",),
    "state": ("stateprovinceid", "stateprovince", "state"),
    "postal_code": ("postalcode", "zip"),
}
STATE_HEADERS = {
    "state": ("stateprovinceid", "id"),
    "state_name": ("stateprovincecode", "code", "name"),
}
PARTY_ID_HEADERS = ("businessentityid", "storeid", "personid", "shipmethodid", "id")
PERSON_NAME_HEADERS = ("firstname", "middlename", "lastname")

_RECORD_KEY = ("path", "record_no")


def build_address_blocks(files: DataFrame, resolve_states: bool = False) -> DataFrame:
    """Build printable address lines from the latest record of each address.

    A numeric state is treated as an ID and omitted, unless ``resolve_states`` is set and its code or
    name is found in the staged ``stateprovince`` exports.
    """
    addresses = _get_latest_records(files, "address", ADDRESS_HEADERS)
    state = when(~col("state").rlike(r"\A[0-9]+\z"), col("state"))
    if resolve_states:
        addresses = lookup_join(
            addresses,
            _get_latest_records(files, "stateprovince", STATE_HEADERS),
            "state",
        )
        state = coalesce("state_name", state)
    city_line = concat_non_empty(
        " ", concat_non_empty(", ", col("city"), state), col("postal_code")
    )
    lines = array_remove(array("line1", "line2", city_line), "")
    return addresses.select("address_id", lines.alias("address_lines"))


def format_customer_label() -> Column:
    """Format the customer ID and optional account number as the invoice parser expects."""
    account_suffix = concat(lit("  (Acct "), null_if_empty("accountnumber"), lit(")"))
    return concat_ws("", lit("Customer #"), "customerid", account_suffix)


def bill_to(
    raw: Tables, flag: str = OFFLINE_FLAG, resolve_states: bool = False
) -> DataFrame:
    """Look up the addressee, address, carrier and salesperson for each invoice.

    The addressee is the customer's store name, falling back to the person name and then the customer ID.
    """
    files = raw["source_files"]
    name_expr = first_filled(["name"])
    persons = _get_party_names(
        files,
        "person",
        concat_non_empty(" ", *[first_filled([part]) for part in PERSON_NAME_HEADERS]),
    )
    customer_id_columns = ("customerid", "personid", "storeid")
    customers = current(
        cast_integers(
            select_trimmed_columns(raw, "salescustomer", *customer_id_columns),
            *customer_id_columns
        ),
        "customerid",
    )

    foreign_keys = ("customerid", "shipmethodid", "salespersonid")
    orders = select_invoice_orders(
        raw, *foreign_keys, "accountnumber", "billtoaddressid", flag=flag
    )
    orders = orders.withColumn("by_number", format_customer_label())
    enriched_df = lookup_join(
        cast_integers(orders, *foreign_keys), customers, "customerid"
    )
    for lookup_df in (
        _get_party_names(files, "store", name_expr).toDF("storeid", "store"),
        persons.toDF("personid", "person"),
        persons.toDF("salespersonid", "salesperson"),
        _get_party_names(files, "shipmethod", name_expr).toDF(
            "shipmethodid", "ship_via"
        ),
        build_address_blocks(files, resolve_states).toDF("billtoaddressid", "bill_to"),
    ):
        enriched_df = lookup_join(enriched_df, lookup_df, lookup_df.columns[0])
    return enriched_df.select(
        "row_no",
        coalesce("store", "person", "by_number").alias("customer_label"),
        "bill_to",
        empty_if_null("ship_via").alias("ship_via"),
        empty_if_null("salesperson").alias("salesperson"),
    )


def _get_latest_records(
    files: DataFrame, table: str, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the latest record per non-empty key, using the first field in ``headers`` as the key."""
    key = next(iter(headers))
    fields = [first_filled(names).alias(field) for field, names in headers.items()]
    latest_df = last_per_key(
        repaired_records(files, table).select(*_RECORD_KEY, *fields), [key], _RECORD_KEY
    )
    return latest_df.where(col(key) != "").drop(*_RECORD_KEY)


def _get_party_names(files: DataFrame, table: str, name_expr: Column) -> DataFrame:
    """Return ``id`` and ``name`` from the latest record of each party."""
    fields = [first_filled(PARTY_ID_HEADERS).alias("id"), name_expr.alias("name")]
    records = repaired_records(files, table).select(*_RECORD_KEY, *fields)
    return last_per_key(cast_integers(records, "id"), ["id"], _RECORD_KEY).select(
        "id", "name"
    )
