import zlib

import numpy as np
import pyarrow as pa
import pytest

from roomnights.llm.corpus import read_documents, read_labels
from roomnights.llm.quality_classifier import (
    embed,
    fit_neighbour_model,
    score_documents,
)
from roomnights.llm.queries import quality_scores
from tests.comparison import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
HIGH_QUALITY_ROWS = [(100 + n, generate_text(80, seed=n)) for n in range(30)]
LOW_QUALITY_ROWS = [
    (200 + n, generate_text(80, seed=50 + n).upper().replace(" ", "!! "))
    for n in range(30)
]


def test_classifier_has_high_per_class_recall_on_held_out_documents(spark, medium_dir):
    scored_pdf = quality_scores(spark, medium_dir).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_labels(spark, medium_dir).toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_documents(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    read_labels(spark, small_dir).selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    before_pdf, after_pdf = (
        quality_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (small_dir, tmp_path)
    )
    assert np.allclose(before_pdf.score, after_pdf.score)


def test_scores_match_brute_force_on_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["label", "score", "vector"]
    )
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in HIGH_QUALITY_ROWS[:20] + LOW_QUALITY_ROWS[:20]
    ] + [(None, 1), (999, 0), (4, None)]
    model = fit_neighbour_model(
        documents_df, create_df(spark, labels * 2, LABEL_SCHEMA), max_labelled=30
    )
    assert len(model.labels) == 30

    def compute_reference_score(text):
        similarities = (
            model.vectors @ embed(pa.array([text or ""]), model.projection)[0]
        )
        weights = np.where(
            similarities >= sorted(similarities)[-5], similarities, 0
        ).clip(0)
        return (
            weights @ model.labels / weights.sum()
            if weights.any()
            else model.labels.mean()
        )

    scored_rows = score_documents(documents_df, model, neighbours=5).collect()
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        sorted(compute_reference_score(text) for _, text in rows)
    )
    assert all(
        dict(scored_rows)[doc_id] == pytest.approx(float(doc_id < 200))
        for doc_id, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    )


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = create_df(spark, [], LABEL_SCHEMA)
    documents_df = create_documents_df(spark, HIGH_QUALITY_ROWS)
    empty_documents_df = create_documents_df(spark, [])
    scored_df = score_documents(
        documents_df, fit_neighbour_model(documents_df, empty_labels_df)
    )
    assert {row.score for row in scored_df.collect()} == {0.5}
    assert score_documents(
        empty_documents_df, fit_neighbour_model(empty_documents_df, empty_labels_df)
    ).isEmpty()
