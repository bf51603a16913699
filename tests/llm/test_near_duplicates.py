import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import queries
from flightlens.llm.near_duplicates.candidates import prefix_filter_buckets
from flightlens.llm.near_duplicates.components import connected_components
from flightlens.llm.near_duplicates.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from flightlens.llm.near_duplicates.signatures import MinHash
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    split_words,
)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_near_duplicates(texts: dict):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in find_connected_components(shingle_sets, edges).items()
    }


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"w{seed}"
    return " ".join(words)


def test_groups_match_brute_force_near_threshold(spark):
    words = generate_random_text(600, 1).split()
    base_text = generate_random_text(120, 2)
    chained_texts = [
        " ".join(words[start : start + 104]) for start in range(0, 400, 12)
    ]
    boundary_words = generate_random_text(200, 3).split()
    boundary_texts = [" ".join(boundary_words[:size]) for size in (104, 79, 60)]
    edited_texts = [
        apply_random_edits(base_text, 1 + seed % 5, seed) for seed in range(150)
    ]
    case_variants = [
        "One two",
        "one\tTWO ",
        "two one",
        "É one two",
        "é one two",
        "one two three four five",
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + chained_texts
        + boundary_texts
        + edited_texts
        + [base_text] * 40
        + case_variants
    )
    doc_ids = random.Random(0).sample(range(-100, 900), len(texts))
    result = find_near_duplicate_groups(
        create_documents_df(spark, texts, doc_ids, clashing=True), tile_size=16
    )
    assert set(map(tuple, result.collect())) == brute_force_near_duplicates(
        dict(zip(doc_ids, texts))
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert set(
        map(tuple, queries.near_duplicates(spark, sample_dir).collect())
    ) == brute_force_near_duplicates(sample_texts)


@pytest.mark.parametrize("edits", [0, 4, 12, 28])
def test_odd_sketches_estimate_high_jaccard_similarity(edits):
    minhash = MinHash()
    pairs = [
        (
            generate_random_text(1000, seed),
            apply_random_edits(generate_random_text(1000, seed), edits, seed),
        )
        for seed in range(30)
    ]
    errors = []
    for pair in pairs:
        left_sketch, right_sketch = np.array(
            minhash.sign(pa.array(pair)).field("sketch").to_pylist()
        ).view(np.uint64)
        hamming_distance, (left, right) = int(
            np.bitwise_count(left_sketch ^ right_sketch).sum()
        ), map(shingles, pair)
        assert hamming_distance <= minhash.most_differing_bits
        errors.append(
            minhash.estimate(hamming_distance) - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def test_prefix_filter_keeps_pairs_with_enough_matching_bands_despite_bucket_skew(
    spark,
):
    rng = random.Random(1)
    buckets = {
        doc_id: [100 * band + rng.randrange(1 + band) for band in range(9)]
        for doc_id in range(200)
    }
    signatures_df = create_small_table(
        spark, list(buckets.items()), "doc_id bigint, buckets array<bigint>"
    )
    prefix_buckets = defaultdict(set)
    for bucket, doc_id in prefix_filter_buckets(signatures_df, 4).collect():
        prefix_buckets[doc_id].add(bucket)
    matching_pairs = [
        pair
        for pair in combinations(buckets, 2)
        if len({*buckets[pair[0]]} & {*buckets[pair[1]]}) >= 4
    ]
    assert len(matching_pairs) > 1000 and all(
        prefix_buckets[left_id] & prefix_buckets[right_id]
        for left_id, right_id in matching_pairs
    )


def test_rejects_minhash_settings_that_would_miss_pairs():
    assert (
        MinHash().miss_chance < 1e-6
        and MinHash(percent=50, band_samples=2).miss_chance < 1e-4
    )
    for settings in (
        {"percent": 50},
        {"percent": 0},
        {"agreeing_bands": 65},
        {"sketch_bits": 100},
    ):
        with pytest.raises(ValueError):
            MinHash(**settings)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(900, 999)), (7, 7)]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_small_table(spark, edges, "one bigint, other bigint")
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_random_text(200, 1)
    other_text = generate_random_text(200, 2)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 0)),
        (8, other_text),
        (8, other_text),
        (None, text),
        (9, None),
        (10, None),
    ]
    documents = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], clashing=True
    )
    result = drop_near_duplicates(documents)
    assert result.dtypes == documents.dtypes
    assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
        set(rows[1:])
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
