"""Credential detection and redaction using only built-in Spark functions.

A credential often has several components: an identifier, a secret and an endpoint. Strong patterns are
reported wherever they match. Weak patterns, such as a short password or a host name, would produce too
many false positives, so they are reported only if a complementary component occurs nearby in the same
scope. A scope is a paragraph or a ``[section]``.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from weirhouse.llm.corpus import row_key, split_by_findings, sanitize_text
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum distance, in code points, between two components of the same credential.
MAX_LINK_DISTANCE = 200
REDACTION_MARKER = "[REDACTED]"

_BLOCK_CHARS = 256


class CredentialRule(NamedTuple):
    """A detection rule: find leftmost, non-overlapping matches of ``pattern``, then keep those matching ``required``."""

    name: str
    role: str | None
    is_strong: bool
    pattern: str
    required: str = ""


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_PORT = "(?::[0-9]{1,5})?"
_HOST = f"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9]{_PORT}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Detection rules. Findings with the same start offset are listed in this order.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        rf"^\w+{_ASSIGNMENT}{_VALUE}{{8}}",
    ),
    CredentialRule("access", IDENTIFIER, True, "AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", SECRET, True, "[0-9a-f]{32,}"),
    CredentialRule(
        "account",
        IDENTIFIER,
        False,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|account|app|key)[_-]?s?id){_ASSIGNMENT}[\w.@-]*\w",
    ),
    CredentialRule("session", IDENTIFIER, False, r"ASIA[A-Z0-9]{16}\b"),
    CredentialRule(
        "passphrase",
        SECRET,
        False,
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:access|secret|api)[_-]?key){_ASSIGNMENT}[^\s"',;]+""",
    ),
    CredentialRule("userinfo", SECRET, False, r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)"),
    CredentialRule(
        "opaque",
        SECRET,
        False,
        r"(?<![\w+/.:-])[\w+/-]{24,}={0,2}",
        r"^(?=.*[0-9])(?=.*[a-z][A-Z0-9])(?=.*[A-Z][A-Z0-9])",
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        False,
        rf"(?<![a-z])[a-z][a-z0-9+]{{1,19}}+://(?:[^\s/@]+@)?{_HOST}",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        False,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z0-9+]+://){_HOST}",
    ),
    CredentialRule(
        "address",
        ENDPOINT,
        False,
        rf"(?=[0-9])(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}{_PORT}(?!\w|\.[0-9])",
    ),
)
_SCOPE_BREAK = CredentialRule(
    "break", None, False, r"\n(?=[ \t\r]*\n|\[[^\]\n]+\][ \t\r]*\n)"
)


def scan_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, match count per strong rule, and comma-separated ``kind:start:end`` spans.

    Spans use code point offsets, are end-exclusive and are sorted by start. ``base_sha256`` is the digest of
    the serialized strong spans. ``spans`` also includes the linked weak spans, which ``n_linked`` counts.

    Null and empty texts have no spans and get the digest of the empty string. Texts are scanned in full.
    Rows with a null or duplicate id each get their own result; empty input returns no rows.
    """
    scanned = lookup_join(
        documents.select(row_key()), find_secrets(documents, max_distance), "row"
    )
    spans = coalesce("spans", array())
    strong_spans = F.filter(spans, lambda span: span["is_strong"])

    def count_matches(rule: CredentialRule) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == rule.name))
            .cast("long")
            .alias(f"n_{rule.name}")
        )

    def serialize_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "row.doc_id",
        *(count_matches(rule) for rule in CREDENTIAL_RULES if rule.is_strong),
        sha2(serialize_spans(strong_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (size(spans) - size(strong_spans)).cast("long").alias("n_linked"),
    )


def redact_secrets(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each group of overlapping credential spans in ``text`` with ``marker``, keeping all rows and columns.

    Texts without spans, including nulls, are unchanged. ``n_chars``, if present, is recomputed for redacted texts.
    """
    clean, candidates = split_by_findings(
        documents, find_secrets(documents, max_distance)
    )
    # Indexing into UTF-8 scans from the start, so split into blocks to keep long texts with many spans fast.
    blocks = regexp_extract_all(
        sanitize_text("document.text"), lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
    )
    spans = col("spans")

    def slice_text(start: Column, end: Column) -> Column:
        first_block, last_block = (
            floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = array_join(
            F.slice("blocks", first_block + 1, last_block - first_block + 1), ""
        )
        return substr(block_text, start % _BLOCK_CHARS + 1, end - start)

    def build_redacted_segment(span: Column) -> Column:
        previous_end = zeroifnull(span["covered_to"])
        starts_new_group = span["covered_to"].isNull() | (span["start"] > previous_end)
        return when(
            starts_new_group,
            concat(slice_text(previous_end, span["start"]), lit(marker)),
        )

    suffix = slice_text(
        array_max("spans.end"), size("blocks").cast("long") * _BLOCK_CHARS
    )
    redacted_text = when(
        spans.isNotNull(),
        concat(array_join(transform(spans, build_redacted_segment), ""), suffix),
    )
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in documents.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(documents.schema["n_chars"].dataType)
        )
    output_doc = when(spans.isNull(), col("document")).otherwise(redacted_doc)
    candidates = candidates.withColumn("blocks", blocks).withColumn(
        "redacted", redacted_text
    )
    return clean.union(candidates.select(inline(array(output_doc))))


def find_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``row`` and the sorted ``spans`` for each document with at least one finding.

    A span has ``start``, ``end``, ``kind``, ``is_strong`` and ``covered_to``, the maximum end of the preceding spans.
    """
    matches = stage(_extract_matches(documents)).table
    findings = matches.where("is_strong").unionByName(
        _find_linked_weak_matches(matches.where("NOT is_strong"), matches, max_distance)
    )
    # A weak match with the same span as a strong match is redundant.
    min_rank = F.min("rank").over(Window.partitionBy("row", "start", "end"))
    deduplicated = (
        findings.repartition("row").distinct().withColumn("first_kind", min_rank)
    )
    deduplicated = deduplicated.where("is_strong OR rank = first_kind")
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "rank", "end", "kind", "is_strong", "covered_to")
    with_coverage = deduplicated.withColumn(
        "covered_to", F.max("end").over(preceding_window)
    )
    return with_coverage.groupBy("row").agg(
        array_sort(collect_list(span)).alias("spans")
    )


def _extract_matches(documents: DataFrame) -> DataFrame:
    """Return every match with its offsets and scope. Match and gap lengths are shuffled instead of the text."""
    texts = documents.select(row_key(), sanitize_text().alias("text"))
    # A finding requires a secret or a strong match, so most texts can skip the remaining patterns.
    is_candidate = reduce(
        or_,
        (
            _has_match(rule)
            for rule in CREDENTIAL_RULES
            if rule.is_strong or rule.role == SECRET
        ),
    )
    match_arrays = [
        _steps(rule, rank)
        for rank, rule in enumerate([*CREDENTIAL_RULES, _SCOPE_BREAK])
    ]
    matches = texts.select("row", inline(when(is_candidate, concat(*match_arrays))))

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row", "rank").orderBy("number")
    )
    with_offsets = (
        matches.distinct()
        .repartition("row")
        .withColumns({"end": end, "start": end - col("length")})
    )
    scope = count_if(col("role").isNull()).over(
        Window.partitionBy("row").orderBy("start")
    )
    valid_matches = with_offsets.withColumn("scope", scope).where(
        "role IS NOT NULL AND passes"
    )
    return valid_matches.select(
        "row", "scope", "start", "end", "rank", "kind", "role", "is_strong"
    )


def _has_match(rule: CredentialRule) -> Column:
    """Check whether ``text`` matches the rule. Prefiltering on delimiters is much faster than the regex alone."""
    delimiters = (
        (":", "=")
        if _ASSIGNMENT in rule.pattern
        else ("://",) if "://" in rule.pattern else ("",)
    )
    return reduce(or_, map(col("text").contains, delimiters)) & col("text").rlike(
        rule.pattern
    )


def _steps(rule: CredentialRule, rank: int) -> Column:
    """Return one struct per match with its length and the length of the gap since the previous match."""
    rule_fields = {
        "rank": rank,
        "kind": rule.name,
        "role": lit(rule.role).cast("string"),
        "is_strong": rule.is_strong,
    }

    def build_match_struct(pair: Column, index: Column) -> Column:
        return struct(
            *(lit(value).alias(name) for name, value in rule_fields.items()),
            index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            pair["match"].rlike(rule.required).alias("passes"),
        )

    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    pairs = zip_with(
        gaps, matches, lambda gap, match: struct(gap.alias("gap"), match.alias("match"))
    )
    return when(_has_match(rule), transform(pairs, build_match_struct)).otherwise(
        array()
    )


def _find_linked_weak_matches(
    weak_matches: DataFrame, all_matches: DataFrame, max_distance: int
) -> DataFrame:
    """Return the weak matches within ``max_distance`` of a complementary match, possibly with duplicates.

    A secret and any other role are complementary. This is a binned interval join with a bin size of
    ``max_distance``. Each bin is first aggregated to its bounding interval, which avoids a join explosion
    on texts with many matches. Gaps within that interval are too narrow to cause false positives.
    """
    bin_size = max(max_distance, 1)

    def explode_bins(df: DataFrame, margin: int, is_secret: Column) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / bin_size),
            floor((col("end") + margin) / bin_size),
        )
        return df.select("*", explode(bins).alias("cell"), is_secret.alias("is_secret"))

    join_keys = ["row", "scope", "cell", "is_secret"]
    binned_matches = explode_bins(all_matches, 0, col("role") == SECRET)
    bin_bounds = binned_matches.groupBy(join_keys).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    is_in_range = (col("first") <= col("end") + max_distance) & (
        col("last") >= col("start") - max_distance
    )
    return (
        explode_bins(weak_matches, max_distance, col("role") != SECRET)
        .join(bin_bounds, join_keys)
        .where(is_in_range)
        .select(weak_matches.columns)
    )
