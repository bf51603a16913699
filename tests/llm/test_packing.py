import random
from collections import Counter, defaultdict

import pytest

from flightlens.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit_decreasing,
    pack_documents,
    summarize_packing,
)
from flightlens.storage.formats import create_small_table

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit_decreasing([7, 6, 3, 2], {10: 10}) == (
        [0, 1, 0, 1],
        [10] * 4,
        [0, 0, 7, 6],
    )


def test_selects_cheapest_length_and_shrinks_last_sequence():
    costs = {4: 5, 8: 8, 16: 24}
    assert best_fit_decreasing([9, 5, 5, 5, 4], costs) == (
        [0, 0, 1, 2, 3],
        [16, 16, 8, 8, 4],
        [0, 9, 0, 0, 0],
    )
    assert best_fit_decreasing([6, 6], {6: 7, 10: 10})[1] == [6, 6]


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1.2))) for doc_id in range(3000)]
    rows += [(-1, 8192), (-2, 8193), (-3, 100_000), (None, 50), *[(-4, 300)] * 900]
    documents = create_small_table(spark, rows, TOKEN_COUNTS_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS piece", "3 AS count"
    )
    packed_df = pack_documents(documents, shard_pieces=1000)
    placements = packed_df.collect()
    token_counts = Counter()
    sequences = defaultdict(list)
    for row in placements:
        assert row.token_start == row.piece * max(SEQUENCE_LENGTHS)
        token_counts[row.doc_id] += row.n_tokens
        sequences[row.sequence_id].append(row)
    assert token_counts == dict(rows) | {-4: 900 * 300}
    for chunks in sequences.values():
        end_offsets = sorted(row.position + row.n_tokens for row in chunks)
        assert sorted(row.position for row in chunks) == [0, *end_offsets[:-1]]
        assert {row.capacity for row in chunks} == {
            min(length for length in SEQUENCE_LENGTHS if length >= end_offsets[-1])
        }
    summary = summarize_packing(packed_df).collect()
    assert (
        sum(row.tokens for row in summary)
        / sum(row.sequences * row.capacity for row in summary)
        > 0.98
    )
    assert Counter(
        pack_documents(documents.repartition(7), shard_pieces=1000).collect()
    ) == Counter(placements)


def test_documents_without_tokens_have_null_sequence(spark):
    placements = pack_documents(
        create_small_table(spark, [(1, 0), (2, None), (3, -5)], TOKEN_COUNTS_SCHEMA)
    ).collect()
    assert sorted(placements) == [
        (doc_id, 0, 0, 0, None, None, None) for doc_id in (1, 2, 3)
    ]
    assert (
        pack_documents(create_small_table(spark, [], TOKEN_COUNTS_SCHEMA)).count() == 0
    )


def test_sequence_lengths_must_be_positive(spark):
    with pytest.raises(ValueError):
        pack_documents(create_small_table(spark, [], TOKEN_COUNTS_SCHEMA), {0: 1})
