"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Texts are normalized to templates in which these values are typed slots: "Ann walks 3 km" becomes "<name>
walks <number> <unit>". N-grams of the document templates are hash-joined to those of the benchmark.
Aligned n-grams form one match, which counts only if its slot values were substituted consistently, as
when a question is repeated with different values.

Names are detected by capitalization alone, so each text is also matched verbatim in lowercase to catch
copies that differ in case.

Documents with the same benchmark n-grams at the same relative offsets share a fingerprint (the
``footprint`` column), which is evaluated once. Boilerplate common to many items is therefore joined to
them once per fingerprint rather than once per document.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weirhouse.llm.corpus import (
    ROW_KEY_FIELD,
    map_chunks,
    row_key,
    split_by_findings,
    sanitize_text,
    select_texts,
)
from weirhouse.llm.words import (
    Words,
    hash_strings,
    is_letter_or_mark,
    split_words,
    window_hashes,
)
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.key_filter import PROBE_SHIFTS, KeyFilter
from weirhouse.sources.scratch import stage

# Spelled-out numbers. "One" is excluded because it is just as often a pronoun.
NUMBER_WORDS = """
zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, etc. Treated as units only after a number.
UNIT_WORDS = """
mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile
mg g kg gram kilogram ton tonne ounce oz pound lb
ml l liter litre gallon quart pint cup
ms second minute min hour h day week month year
mph kph dollar cent euro yen rupee percent degree kb mb gb tb watt kw volt
""".split()
UNIT_SYMBOLS = "$€£¥₹%°"
# Common words that start a sentence or question, and so are capitalized without being names.
SENTENCE_START_WORDS = """
a after all an and are as at before but by calculate can did do does each every find for from given he her his how i if
in is it its let of on she so suppose that the their then there these they this to we what when where which while who
why with you
""".split()

_LETTERS, _DIGITS, _SIGN = 1, 2, 3
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = ["", "<number>", "<name>", "<unit>"]

_WINDOW_FIELDS = "window bigint, is_template boolean, place bigint, tokens bigint, slots array<bigint>"


class MatchConfig(NamedTuple):
    """Match thresholds: a document is contaminated if it matches ``min_tokens`` or the fraction ``min_share`` of an item.

    Items shorter than the n-gram size ``window`` must match in full; those shorter than ``min_item_tokens`` are ignored.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_share: float = 0.6


class TokenizedChunk(NamedTuple):
    """The tokens of a chunk of texts.

    For a slot, ``values`` holds a hash of its words with the slot type in the low two bits; for a literal token, 0.
    """

    tokens: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids``, ``matched_tokens``
    (the maximum across items) and ``changed_slots`` (the number of substituted values).

    ``benchmark`` must have ``item_id`` and ``text``. Case and punctuation are ignored and texts are searched
    in full. Null and empty texts on either side never match. Items with identical text are deduplicated to
    their lowest id, which may be null. Rows with a null or duplicate id each get their own result. Empty
    input returns no rows, and an empty benchmark marks every document as clean.
    """
    fingerprints, leaked_items = _search_benchmark_overlap(documents, benchmark, config)
    leak_summary = leaked_items.groupBy("footprint").agg(
        array_sort(collect_set(struct("item.item_id")))["item_id"].alias("item_ids"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.sum("changed_slots").alias("changed_slots"),
    )
    return lookup_join(
        documents.select(row_key()),
        lookup_join(fingerprints, leak_summary, "footprint", how="inner"),
        "row",
    ).select(
        "row.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(
            zeroifnull(name).cast("long").alias(name)
            for name in ("matched_tokens", "changed_slots")
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that ``find_contamination`` marks as clean, keeping all columns."""
    fingerprints, leaked_items = _search_benchmark_overlap(documents, benchmark, config)
    contaminated = lookup_join(
        fingerprints,
        leaked_items.select("footprint").distinct(),
        "footprint",
        how="left_semi",
    )
    clean, candidates = split_by_findings(
        documents, contaminated.select("row", lit(True).alias("goes"))
    )
    return clean.union(candidates.where("goes IS NULL").select("document.*"))


def _search_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``row`` and ``footprint`` for documents with a benchmark n-gram, and the leaked items per fingerprint."""
    benchmark_ngrams, metrics = stage(
        _extract_benchmark_ngrams(benchmark, config),
        widths=collect_set(F.size("slots")),
    )
    candidate_ngrams = _extract_candidate_ngrams(
        documents,
        KeyFilter.of(benchmark_ngrams, col("window"), metrics["rows"]),
        metrics["widths"],
    )
    matched_ngrams = lookup_join(
        candidate_ngrams,
        benchmark_ngrams.select("window", "is_template").distinct(),
        "window",
        "is_template",
        how="left_semi",
    )
    fingerprinted = stage(_with_fingerprints(matched_ngrams)).table
    return fingerprinted.select("row", "footprint").distinct(), _find_leaked_items(
        fingerprinted.drop("row").distinct(), benchmark_ngrams, config
    )


def _with_fingerprints(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's offset from the document's first match (``at``) and a 128-bit hash of all the document's matches."""
    doc_window = Window.partitionBy("row")
    deduplicated = ngrams.select(
        "row", "window", "is_template", "place", col("slots").alias("found")
    ).distinct()
    with_offsets = deduplicated.withColumn(
        "at", col("place") - F.min("place").over(doc_window)
    ).drop("place")
    hash_halves = (
        bit_xor(xxhash64(lit(seed), "window", "is_template", "at", "found"))
        for seed in range(2)
    )
    return with_offsets.withColumn(
        "footprint", struct(*(half.over(doc_window) for half in hash_halves))
    )


def _find_leaked_items(
    candidate_ngrams: DataFrame, benchmark_ngrams: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``footprint``, ``item``, ``matched_tokens`` and ``changed_slots`` for each item a fingerprint matches."""
    matched_ngrams = lookup_join(
        candidate_ngrams, benchmark_ngrams, "window", "is_template", how="inner"
    )
    group_keys = ("footprint", "item", "is_template", "tokens")

    # One row per item token at each alignment offset against the document.
    slot_pairs = posexplode(arrays_zip("slots", "found")).alias("step", "pair")
    aligned = matched_ngrams.select(
        "*", (col("at") - col("place")).alias("shift"), slot_pairs
    )
    item_value = col("pair.slots")
    doc_value = col("pair.found")
    matches = aligned.groupBy(*group_keys, "shift").agg(
        collect_set(col("place") + col("step")).alias("places"),
        collect_set(
            when(
                item_value != 0, struct(item_value.alias("old"), doc_value.alias("new"))
            )
        ).alias("swaps"),
    )
    # Each value must map to a single replacement. Two numbers may share one, but names and units must stay distinct.
    non_numeric_substitutions = F.filter(
        "swaps", lambda sub: sub["old"].bitwiseAND(3) != _NUMBER
    )
    is_consistent = (F.size(array_distinct("swaps.old")) == F.size("swaps")) & (
        F.size(array_distinct(non_numeric_substitutions["new"]))
        == F.size(non_numeric_substitutions)
    )
    changed_count = F.size(
        F.filter("swaps", lambda sub: sub["old"] != sub["new"])
    ).alias("changed")
    matched_positions = matches.where(is_consistent).select(
        *group_keys, changed_count, explode("places")
    )
    coverage = matched_positions.groupBy(*group_keys).agg(
        F.size(collect_set("col")).alias("matched"), F.max("changed").alias("changed")
    )
    meets_threshold = col("matched") >= least(
        lit(config.min_tokens), config.min_share * col("tokens")
    )
    leaked_items = coverage.where(meets_threshold).groupBy("footprint", "item")
    return leaked_items.agg(
        F.max("matched").alias("matched_tokens"),
        F.max("changed").alias("changed_slots"),
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    items = items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"), "text"
    )

    def extract_ngrams(chunk: pa.RecordBatch) -> list:
        ngram_sizes = range(
            min(config.min_item_tokens, config.window), config.window + 1
        )
        ngrams = pa.concat_batches(
            _iter_ngrams(chunk["item"], chunk["text"], ngram_sizes)
        )
        ngram_size = pc.list_value_length(ngrams["slots"])
        return ngrams.filter(
            pc.equal(ngram_size, pc.min_element_wise(ngrams["tokens"], config.window))
        ).columns

    return map_chunks(
        items,
        extract_ngrams,
        f"item struct<item_id: bigint, text_hash: bigint>, {_WINDOW_FIELDS}",
    )


def _extract_candidate_ngrams(
    documents: DataFrame, key_filter: KeyFilter, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return the n-grams that may occur in the benchmark. The filter drops nearly all others before the shuffle."""
    broadcast_bits = documents.sparkSession.sparkContext.broadcast(key_filter.bits)

    def extract_ngrams(chunk: pa.RecordBatch) -> list:
        filter_bits = np.frombuffer(broadcast_bits.value, np.uint8)
        return pa.concat_batches(
            _iter_ngrams(chunk["row"], chunk["text"], ngram_sizes or [1], filter_bits)
        ).columns

    return map_chunks(
        select_texts(documents, row_key()),
        extract_ngrams,
        f"{ROW_KEY_FIELD}, {_WINDOW_FIELDS}",
    )


def _iter_ngrams(
    keys: pa.Array,
    texts: pa.Array,
    ngram_sizes: Sequence[int],
    filter_bits: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of verbatim and template n-grams in which at least half the tokens are literals."""
    words = split_words(texts, _classify_character)
    verbatim = TokenizedChunk(
        words.folded_hashes(), np.zeros(len(words.codes), np.int64), words.bounds
    )
    for is_template, tokenized in (
        (False, verbatim),
        (True, build_template(words, verbatim.tokens)),
    ):
        for size in ngram_sizes:
            hashes = window_hashes(tokenized.tokens, size)
            starts = (
                np.arange(len(hashes))
                if filter_bits is None
                else _probe_key_filter(hashes, filter_bits)
            )
            text_indices = np.searchsorted(tokenized.bounds, starts, "right") - 1
            slots = tokenized.values[starts[:, None] + np.arange(size)]
            is_valid = (starts + size <= tokenized.bounds[text_indices + 1]) & (
                2 * np.count_nonzero(slots, axis=1) <= size
            )
            starts = starts[is_valid]
            text_indices = text_indices[is_valid]
            yield pa.record_batch(
                {
                    "key": keys.take(text_indices),
                    "window": hashes[starts].view(np.int64),
                    "is_template": np.full(len(starts), is_template),
                    "place": starts - tokenized.bounds[text_indices],
                    "tokens": np.diff(tokenized.bounds)[text_indices],
                    "slots": pa.ListArray.from_arrays(
                        np.arange(len(starts) + 1) * size, slots[is_valid].ravel()
                    ),
                }
            )


def _probe_key_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that a ``KeyFilter`` with these bits might contain."""
    indices = np.arange(len(hashes))
    for shift in PROBE_SHIFTS:
        bit_positions = (hashes[indices] >> np.uint64(shift)).view(np.int64) & (
            8 * len(bits) - 1
        )
        indices = indices[bits[bit_positions >> 3] >> (bit_positions & 7) & 1 == 1]
    return indices


def _classify_character(character: str) -> int:
    if character in UNIT_SYMBOLS:
        return _SIGN
    return _DIGITS if character.isdigit() else _LETTERS * is_letter_or_mark(character)


def build_template(words: Words, hashes: np.ndarray) -> TokenizedChunk:
    """Replace each run of numbers, names or units with a placeholder, so "1,250.5" or "Mary Ann" is one slot."""
    lowercased = pc.utf8_lower(words.vocabulary)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(word_list, lowercased.type)).to_numpy(
            zero_copy_only=False
        )

    is_capitalized = pc.utf8_is_upper(
        pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
    ).to_numpy(zero_copy_only=False)
    types = np.select(
        [is_in(NUMBER_WORDS), is_capitalized & ~is_in(SENTENCE_START_WORDS)],
        [_NUMBER, _NAME],
    )
    types = types.astype(np.uint8)[words.codes]
    types[words.kinds == _DIGITS] = _NUMBER
    previous_types = np.append(np.uint8(_LITERAL), types)
    previous_types[words.bounds] = _LITERAL
    is_unit_word = is_in([form for unit in UNIT_WORDS for form in (unit, f"{unit}s")])[
        words.codes
    ]
    types[
        (words.kinds == _SIGN) | (is_unit_word & (previous_types[:-1] == _NUMBER))
    ] = _UNIT

    previous_types[1:] = types
    previous_types[words.bounds] = _LITERAL
    token_starts = np.flatnonzero((types == _LITERAL) | (types != previous_types[:-1]))
    types = types[token_starts]
    hash_sums = np.diff(
        np.append(np.uint64(0), np.cumsum(hashes))[np.append(token_starts, len(hashes))]
    )
    is_slot = types != _LITERAL
    return TokenizedChunk(
        np.where(is_slot, hash_strings(pa.array(_PLACEHOLDERS))[types], hash_sums),
        np.where(is_slot, hash_sums.view(np.int64) << 2 | types, 0),
        np.searchsorted(token_starts, words.bounds),
    )
