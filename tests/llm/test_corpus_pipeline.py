import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_random_text,
)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_random_text(150, doc_id) for doc_id in range(1, 61)}
    # The email address is synthetic.
    dirty_texts = {
        100: generate_random_text(150, 100).replace(" ", "### "),
        101: clean_texts[1] + " more",
        102: f"{generate_random_text(150, 102)}:{clean_texts[2][:400]}:{generate_random_text(20, 202)}",
        103: f"{generate_random_text(150, 103)} ann@example.org {generate_random_text(20, 203)}",
    }
    rows = [
        *clean_texts.items(),
        *dirty_texts.items(),
        (5, clean_texts[5]),
        (None, generate_random_text(99, 104)),
        *enumerate(EDGE_CASE_TEXTS[:-1], 200),
    ]
    documents = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], clashing=True
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == documents.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, _, masked = map(by_id, stage_dfs)
    assert set(filtered) == {*clean_texts, 101, 102, 103, None} and set(
        deduplicated
    ) == set(filtered) - {101}
    assert {doc_id: row.text for doc_id, row in masked.items()} == clean_texts | {
        102: f"{generate_random_text(150, 102)}::{generate_random_text(20, 202)}",
        103: dirty_texts[103].replace("ann@example.org", "[EMAIL]"),
        None: generate_random_text(99, 104),
    }
    assert all(row.n_chars == len(row.text) for row in masked.values())
    assert set(by_id(packed_df)) == set(masked) and packed_df.count() == len(masked)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
