"""The password and junk texts in this module are synthetic test data."""

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    make_document_rows,
    generate_text,
    sha256,
    with_colliding_columns,
    write_tables,
)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(150)]
    junk_rows = [
        (doc_id, generate_text(doc_id).replace(" ", "### "))
        for doc_id in range(200, 240)
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _ in clean_rows + junk_rows[:30]
    ]
    stage_trigger_rows = [
        (300, "too short"),
        (301, generate_text(1)),
        (302, f"{generate_text(2)} nearly"),
        (303, f"{generate_text(303)} {generate_text(999, 12)}"),
        (304, f"{generate_text(304)} password=hunter22"),
    ]
    rows = make_document_rows(clean_rows + junk_rows + stage_trigger_rows)
    dataset_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, generate_text(999, 30))]
    )
    expected_rows = [*clean_rows, (304, f"{generate_text(304)} password=[REDACTED]")]
    result = corpus_pipeline.run(spark, dataset_dir).select("doc_id", "decoded_sha256")
    assert sort_rows(result) == sort_rows(
        (doc_id, sha256(text)) for doc_id, text in expected_rows
    )


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    dataset_dir = write_tables(tmp_path, benchmark=[(1, generate_text(8))])
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    *filtered, tokens = [
        stage(spark, docs, dataset_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [len(result.collect()) for result in (*filtered, tokens)] == [
        6,
        11,
        11,
        12,
        12,
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
