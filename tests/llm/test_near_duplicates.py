"""Tests for BagMinHash signatures against exact weighted Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, normalize_rows, random_text
from tests.support import collect_sorted_tuples
from weirhouse.llm import queries
from weirhouse.llm.bag_minhash import (
    pairwise_intersection_sizes,
    build_shingle_bags,
    compute_signatures,
)
from weirhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)


def bag_of(text, shingle_size=5):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    bags, clusters = {doc_id: bag_of(text) for doc_id, text in texts.items()}, {
        doc_id: {doc_id} for doc_id in texts
    }
    weights = {doc_id: bag.total() for doc_id, bag in bags.items()}
    for smaller_doc, larger_doc in combinations(sorted(texts, key=weights.get), 2):
        if (
            weights[smaller_doc] >= 0.79 * weights[larger_doc]
            and weighted_jaccard(bags[smaller_doc], bags[larger_doc]) >= 0.8
        ):
            merged = clusters[smaller_doc] | clusters[larger_doc]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 20], [30, 7]),
        ([0, 3, 6, 2], [2, 4, 3, 4]),
        ([5000, 1], [1300, 0]),
        ([1] * 300 + [0] * 40, [0] * 20 + [1] * 320),
        (list(range(50)), list(range(50, 0, -1))),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    signature_size = 20_000
    texts = [
        " ".join(f"w{word}" for word, weight in enumerate(bag) for _ in range(weight))
        for bag in (left, right)
    ]
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array(texts), 1), signature_size
    )
    jaccard = sum(map(min, left, right)) / sum(map(max, left, right))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard, abs=4 * (jaccard * (1 - jaccard) / signature_size) ** 0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(seed, seed * 7) * (seed % 3 + 1) for seed in range(40)]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 128)
    unbatched = np.vstack(
        [
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 128)
            for text in texts
        ]
    )
    assert (batched == unbatched).all() and np.isfinite(batched[1:].view(float)).all()


def test_intersection_sizes_count_multiplicity_of_rare_and_common_shingles():
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                *rng.choices("abc", k=rng.randint(0, 90)),
                random_text(1, 2500 * (n % 4 == 0)),
            ]
        )
        for n in range(40)
    ]
    intersections = pairwise_intersection_sizes(build_shingle_bags(pa.array(texts), 5))
    bags = list(map(bag_of, texts))
    assert all(
        intersections[i, j] == intersections[j, i] == (bags[i] & bags[j]).total()
        for i, j in combinations(range(40), 2)
    )


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, corpus_dir)
    ) == brute_force_clusters(corpus)


def test_similarity_is_weighted_and_threshold_is_inclusive(spark):
    base_text = random_text(1, 50)
    words = random_text(2, 104).split()
    texts = {
        1: base_text,
        2: f"{base_text} {base_text}",
        3: base_text.upper(),
        4: " ".join(words),
        5: " ".join(words[:84]),
    }
    texts[6] = " ".join(words[21:])
    clusters = collect_sorted_tuples(
        near_duplicate_classes(documents(spark, texts.items())), "doc_id", "class_id"
    )
    assert clusters == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 4), (6, 6)]


@pytest.mark.parametrize("block_shingles", [400, 1 << 18])
def test_large_candidate_groups_match_brute_force_for_any_block_size(
    spark, as_if_large, block_shingles
):
    rng = random.Random(2)
    boilerplate = random_text(1, 80)
    original = random_text(2, 150)
    texts = [
        f"{boilerplate} {random_text(100 + n, rng.randint(4, 40))}" for n in range(120)
    ]
    texts += [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(120)]
    texts += [apply_random_edits(text, 1, rng) for text in rng.sample(texts, 60)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [texts[7]] * 170
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    class_ids = [1, 1, 1, 4, 5, 6, 6, 7, 7, None, 1]
    expected = [
        (doc_id, class_id, doc_id != class_id)
        for (doc_id, _), class_id in zip(EDGE_CASE_ROWS, class_ids)
    ]
    assert normalize_rows(near_duplicate_classes(docs).collect()) == normalize_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents(spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 9)])
    )


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
