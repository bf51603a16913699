from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlens.llm.fingerprints import (
    align_document_pairs,
    compute_fingerprints,
    jaccard_similarity,
    syncmer_anchors,
)
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_random_text,
    uses_python_udf,
)


@pytest.mark.parametrize("k, s", [(24, 4), (5, 4)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        generate_random_text(700, 1),
        "ab" * 600,
        *(
            generate_random_text(200, 2).replace("é", "e")[:size]
            for size in (23, 42, 43, 1047, 1048)
        ),
    ]
    encoded = [text.encode() for text in texts]
    smers = {data[pos : pos + s] for data in encoded for pos in range(len(data))}
    hashed_rows = (
        create_small_table(spark, zip(smers), "part binary")
        .select("part", F.hash("part"))
        .collect()
    )
    smer_hashes = {bytes(smer): hash_value for smer, hash_value in hashed_rows}
    positions_by_doc = defaultdict(list)
    for row in syncmer_anchors(create_documents_df(spark, texts), k=k, s=s).collect():
        positions_by_doc[row.doc_id].append(row.position)
    for doc_id, data in enumerate(encoded):
        hash_windows = [
            [smer_hashes[data[pos + i : pos + i + s]] for i in range(k - s + 1)]
            for pos in range(len(data) - k + 1)
        ]
        syncmers = [
            pos
            for pos, window in enumerate(hash_windows)
            if min(window) in (window[0], window[-1])
        ]
        assert (
            sorted(positions_by_doc[doc_id])
            == [0] * (len(data) < 2 * k - s - 1) + syncmers
        )


def test_fingerprints_match_only_for_identical_texts(spark):
    num_texts = len(EDGE_CASE_TEXTS)
    documents = create_documents_df(
        spark,
        EDGE_CASE_TEXTS * 2 + ["word", "word"],
        [*range(2 * num_texts), None, 3],
        clashing=True,
    )
    result = compute_fingerprints(documents)
    fingerprints = {
        doc_id: tuple(row.fingerprint) for doc_id, row in by_id(result).items()
    }
    assert all(
        fingerprints[doc_id] == fingerprints[doc_id + num_texts] != ()
        for doc_id in range(num_texts)
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[None] == fingerprints[3]
        and len(set(fingerprints.values())) == num_texts - 1
    )
    assert (
        not uses_python_udf(result)
        and compute_fingerprints(documents.limit(0)).count() == 0
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_random_text(2000, 1)
    texts = [
        text,
        text[: len(text) * 3 // 4] + generate_random_text(2000, 2)[: len(text) // 4],
        generate_random_text(2000, 3),
    ]
    fingerprints_df = compute_fingerprints(create_documents_df(spark, texts))
    reference_fingerprint = F.lit(by_id(fingerprints_df)[0].fingerprint)
    scores = dict(
        fingerprints_df.select(
            "doc_id", jaccard_similarity(F.col("fingerprint"), reference_fingerprint)
        ).collect()
    )
    assert scores == {0: 1, 1: pytest.approx(0.6, abs=0.04), 2: 0}


def test_alignment_locates_shifted_passage(spark):
    passage = generate_random_text(100, 1)
    documents = create_documents_df(
        spark, ["x" * 10 + passage, "y" * 333 + passage + generate_random_text(50, 2)]
    )
    (match,) = align_document_pairs(
        documents,
        create_small_table(spark, [(0, 1), (0, 1)], "left_id bigint, right_id bigint"),
    ).collect()
    assert (
        match.shift == 323
        and 10 <= match.left_start < 30
        and 0 <= 10 + len(passage.encode()) - match.left_end < 20
    )
