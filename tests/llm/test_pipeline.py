import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import edited
from tests.llm.test_packing import expected_pieces


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_text = generate_text(200, seed=11)
    other_text = generate_text(200, seed=12)
    # The low-quality text and the email address are synthetic.
    injected_rows = [
        (10, clean_text),
        (11, clean_text.replace(" ", "### ")),
        (12, clean_text.replace(" ", "  ")),
        (13, edited(clean_text, 2, seed=1)),
        (14, f"{other_text} kim@example.org"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + injected_rows),
        ["row", "document", "digest", "length"],
    )
    documents_df.selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retained_edge_cases = {
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if text and text.count(" ") > 20
    }
    expected_rows = [
        *retained_edge_cases,
        injected_rows[2],
        (14, f"{other_text} [EMAIL]"),
    ]
    pieces = [row[:5] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(pieces, key=str) == sorted(
        expected_pieces(expected_rows, 4096), key=str
    )


def test_empty_corpus_preserves_schema_until_packing(spark):
    documents_df = create_documents_df(spark, []).selectExpr(
        "*", "'en' AS lang", "0L AS n_chars"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        assert (
            result_df := stage(spark, documents_df, "")
        ).dtypes == documents_df.dtypes and result_df.isEmpty()
    assert pack(spark, documents_df, "").isEmpty()
