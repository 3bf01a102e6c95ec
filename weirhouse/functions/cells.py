"""Parse the string columns of an export into typed values; invalid values become null.

Spark's casts accept some invalid input ('2024' as a date, a tab before a number) and reject some
valid input ('7.0' as an integer), so values are validated before casting. Each parser takes the
name of a string column and returns a column with the same name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weirhouse.functions.money import AMOUNT_TYPE
from weirhouse.functions.text import normalize_label

# Null markers written by export tools (case-sensitive).
NULL_STRINGS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Strings parsed as true, after trimming and lowercasing.
TRUE_STRINGS = ("true", "1", "t")

# Casting '1e-999999999' would stall a task for minutes, so only exponents of up to four digits are
# cast. A number with a longer exponent is zero, underflows or overflows.
_MANTISSA = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?0*\d{1,4})? *\z"
_UNDERFLOW = _MANTISSA + r"[eE]-0*[1-9]\d{4,} *\z"
_ZERO = r"\A *[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+ *\z"
_PLAIN_INTEGER = r"\A *[+-]?\d{1,18}(?:\.0*)? *\z"
_TIMESTAMP = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"


def as_amount(name: str) -> Column:
    """Parse a decimal with optional sign and exponent, rounding to four places (ties away from zero)."""
    quoted_col = f"`{name}`"
    return expr(f"""
        coalesce(
            CASE WHEN {quoted_col} RLIKE r'{_NUMBER}' THEN try_cast({quoted_col} AS {AMOUNT_TYPE}) END,
            CASE WHEN {quoted_col} RLIKE r'{_ZERO}|{_UNDERFLOW}' THEN 0 END
        ) AS {quoted_col}
    """)


def as_integer(name: str) -> Column:
    """Parse a numeric string as a 64-bit integer: '7.0' and '0.7e1' become 7, '2.5' becomes null.

    The first branch is a fast path that covers nearly all values. Any other value is an integer
    if and only if rounding leaves its significant digits unchanged.
    """
    quoted_col = f"`{name}`"
    rounded = f"try_cast({quoted_col} AS decimal(20,0))"
    return expr(rf"""
        CASE
            WHEN {quoted_col} RLIKE r'{_PLAIN_INTEGER}' THEN cast(substring_index({quoted_col}, '.', 1) AS bigint)
            WHEN {quoted_col} RLIKE r'{_ZERO}' THEN 0
            WHEN {quoted_col} RLIKE r'{_NUMBER}'
                AND btrim(regexp_replace({quoted_col}, r'[eE].*|\D', ''), '0') = btrim(cast({rounded} AS string), '-0')
                THEN try_cast({rounded} AS bigint)
        END AS {quoted_col}
    """)


def as_time(name: str) -> Column:
    """Parse a valid YYYY-MM-DD date with an optional time of day as ``timestamp_ntz``."""
    return expr(
        f"CASE WHEN `{name}` RLIKE r'{_TIMESTAMP}' THEN try_cast(`{name}` AS timestamp_ntz) END AS `{name}`"
    )


def as_text(name: str) -> Column:
    """Return the string unchanged, or null if it is empty or a null marker."""
    null_literals = ", ".join(f"'{marker}'" for marker in ("", *NULL_STRINGS))
    return expr(
        f"CASE WHEN `{name}` NOT IN ({null_literals}) THEN `{name}` END AS `{name}`"
    )


def as_flag(name: str) -> Column:
    """Return true if the normalized value is in ``TRUE_STRINGS``; anything else, including null, is false."""
    return normalize_label(name).isin(*TRUE_STRINGS).alias(name)


CELL_RULES = {
    "integer": as_integer,
    "amount": as_amount,
    "time": as_time,
    "text": as_text,
    "flag": as_flag,
}
