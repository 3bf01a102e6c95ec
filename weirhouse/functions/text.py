"""String expressions with Unicode-aware handling of whitespace and letters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    get,
    left,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
LINK = r"(?U)https?://\S+"
MENTION = rf"@({WORD_CHARACTER}+)"

# Code point ranges treated as emoji: pictographs, symbols and dingbats, flags, arrows,
# technical symbols, variation selectors, and miscellaneous symbols and arrows.
EMOJI_RANGES = (
    r"\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{2190}-\x{21FF}"
    r"\x{2300}-\x{23FF}\x{FE00}-\x{FE0F}\x{2B00}-\x{2BFF}"
)

# Check one broad range first to reject ordinary letters before testing the seven exact ranges.
_EMOJI = rf"[\x{{2190}}-\x{{1FAFF}}&&[{EMOJI_RANGES}]]"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def tidy(text: Column | str) -> Column:
    """Trim whitespace and replace null with an empty string."""
    return strip(empty_if_null(text))


def first_non_blank(*columns: Column) -> Column:
    """Return the first non-blank value, trimmed, or '' if there is none."""
    if len(columns) == 1:
        return tidy(columns[0])
    return empty_if_null(get(array_remove(array(*map(tidy, columns)), ""), 0))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison; null becomes ''."""
    return lower(tidy(text))


def normalize_product_name(name: Column | str) -> Column:
    """Normalize a product name for use as a join key. Blank names become null so they never match."""
    return null_if_empty(normalize_label(name))


def concat_non_empty(separator: str, *parts: Column) -> Column:
    """Concatenate the parts with a separator, skipping nulls and empty strings."""
    return array_join(array_remove(array(*parts), ""), separator)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first regex match, or null if none. ``\\s`` matches Unicode whitespace."""
    return null_if_empty(regexp_extract(text, f"(?U){pattern}", group))


def map_label(
    label: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a label in a small static mapping, falling back to ``default``."""
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return coalesce(try_element_at(lookup_map, label), lit(default))


def decode_utf8(content: Column | str) -> Column:
    """Decode UTF-8 bytes, stripping the byte order mark and replacing invalid sequences with U+FFFD."""
    raw = col(content) if isinstance(content, str) else content
    return regexp_replace(make_valid_utf8(raw.cast("string")), r"\A\uFEFF", "")


def clean_text(text: Column | str) -> Column:
    """Remove URLs, mentions, emoji and hash signs from tweet text, and collapse whitespace.

    The patterns run in separate passes because order matters: a mention directly followed by
    a URL must not consume the URL's scheme.
    """
    cleaned = empty_if_null(text)
    for pattern in (LINK, MENTION, _EMOJI):
        cleaned = regexp_replace(cleaned, pattern, "")
    return trim(regexp_replace(replace(cleaned, lit("#")), r"(?U)\s+", " "))


def extract_mentions(text: Column | str) -> Column:
    """Extract @-mentioned usernames, preserving case."""
    return regexp_extract_all(text, lit(MENTION), 1)


def short_name(name: Column | str) -> Column:
    """Return a product name without the size or variant after its first comma."""
    return strip(substring_index(name, ",", 1))


def hashtag(phrase: Column | str) -> Column:
    """Convert a phrase to PascalCase: 'sit-on kayaks' becomes 'SitOnKayaks'."""

    def capitalize(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))

    return array_join(transform(split(phrase, r"(?U)[-\s]+"), capitalize), "")


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)
