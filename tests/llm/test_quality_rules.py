from random import Random

from roomnights.llm.corpus import read_documents, read_labels
from roomnights.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    drop_low_quality,
)
from roomnights.llm.queries import quality_rule_results
from roomnights.llm.sql import QUALITY_RULE_RESULTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python,
    create_documents_df,
    capture_plan,
    generate_text,
    run_sql,
    with_conflicting_columns,
)


def test_query_matches_reference_sql_without_shuffle_or_python_udfs(
    spark, small_dir, capsys
):
    result_df = quality_rule_results(spark, small_dir)
    assert_same_rows(
        result_df, run_sql(QUALITY_RULE_RESULTS_SQL, read_documents(spark, small_dir))
    )
    assert_no_python(plan := capture_plan(result_df, capsys))
    assert "Exchange" not in plan and "Generate" not in plan


def test_query_matches_reference_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = Random(0)
    repetitive_rows = [
        (100 + n, "".join(rng.choices(["a ", "b\n", "a\t"], k=n))) for n in range(80)
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *repetitive_rows]),
        ["verdict", "kept"],
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(QUALITY_RULE_RESULTS_SQL, documents_df.select("doc_id", "text"))
    assert_same_rows(quality_rule_results(spark, str(tmp_path)), expected)


def test_metrics_match_hand_computed_values(spark):
    text = "The b c d e f g h\n \nx <é> !\nThe b c d e f g h"
    (row,) = apply_quality_rules(create_documents_df(spark, [(1, text)])).collect()
    assert row.asDict() == {
        **{
            "doc_id": 1,
            "n_words": 19,
            "word_chars": 25,
            "n_symbols": 2,
            "n_exclamations": 1,
            "n_stop_words": 2,
        },
        **{"n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 16},
        **{
            "broken_rules": ["length", "repetition", "word_length", "symbols"],
            "kept": False,
        },
    }


def test_drop_low_quality_supports_custom_rules_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, generate_text(19)),
                (2, generate_text(20)),
                (2, generate_text(20)),
                (3, None),
            ],
        ),
        ["kept"],
    )
    assert (
        drop_low_quality(documents_df).collect()
        == documents_df.where("doc_id = 2").collect()
    )
    short_documents_df = drop_low_quality(
        documents_df, [QualityRule("brevity", "n_words", at_most=19)]
    )
    assert sorted(row.doc_id for row in short_documents_df.collect()) == [1, 3]
    assert drop_low_quality(documents_df, []).count() == 4
    assert apply_quality_rules(documents_df.limit(0)).isEmpty()


def test_rules_agree_with_quality_labels(spark, medium_dir):
    results_pdf = (
        quality_rule_results(spark, medium_dir)
        .toPandas()
        .merge(read_labels(spark, medium_dir).toPandas())
    )
    pass_rate_by_label = (
        results_pdf[~results_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.1
