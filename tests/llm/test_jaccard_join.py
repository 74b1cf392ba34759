from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from roomnights.llm import jaccard_join
from roomnights.llm.corpus import read_documents
from roomnights.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from roomnights.llm.queries import near_duplicate_classes
from roomnights.llm.shingles import (
    SimilarityConfig,
    prune_candidates,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def edited(text, num_edits, seed):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Near duplicates on both sides of the Jaccard threshold, a transitive chain, and pairs at exactly 0.8 and just below.
NEAR_DUPLICATE_ROWS = [
    (100 + n, edited(generate_text(150, seed=7), n % 4, seed=n)) for n in range(90)
]
CHAIN_ROWS = [
    (300 - n, " ".join(generate_text(400, seed=8).split()[8 * n : 8 * n + 100]))
    for n in range(20)
]
THRESHOLD_ROWS = [
    (400 + n, " ".join(generate_text(54, seed=9).split()[:length]))
    for n, length in enumerate([54, 44, 35])
]
ROWS = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS + CHAIN_ROWS + THRESHOLD_ROWS


def jaccard(left, right):
    return Fraction(
        intersection_size := len(left & right),
        len(left) + len(right) - intersection_size,
    )


def brute_force(rows):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized_docs
    ]
    adjacency = [
        {n for n, b in enumerate(shingle_sets) if jaccard(a, b) >= Fraction(4, 5)}
        for a in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency, strict=True):
        members = neighbours
        while (
            reachable := set().union(*[adjacency[member] for member in members])
        ) != members:
            members = reachable
        class_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, class_id, len(members), len(neighbours) - 1


@pytest.mark.parametrize("block_sets", [8, 1024])
def test_classes_and_link_counts_match_brute_force_for_any_block_size(
    spark, block_sets
):
    documents = with_conflicting_columns(
        create_documents_df(spark, ROWS), ["document", "digest", "class_id"]
    )
    assert Counter(
        find_similarity_classes(documents, block_sets=block_sets).collect()
    ) == Counter(brute_force(ROWS))


def test_result_is_unchanged_without_broadcast_joins(spark, monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(jaccard_join, "broadcast_if_few", lambda df: df)
    documents = create_documents_df(spark, ROWS)
    expected = Counter(brute_force(ROWS))
    assert Counter(find_similarity_classes(documents).collect()) == expected
    classes = {(class_id, size) for _, class_id, size, _ in expected}
    deduped_rows = drop_near_duplicates(documents).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        class_id for class_id, _ in classes
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = Counter(
        brute_force(read_documents(spark, small_dir)["doc_id", "text"].collect())
    )
    assert Counter(near_duplicate_classes(spark, small_dir).collect()) == expected


@pytest.mark.parametrize("block_sets", [2, 1024])
def test_keeps_one_row_per_class_and_preserves_columns(spark, block_sets):
    documents = with_conflicting_columns(
        create_documents_df(spark, ROWS), ["document", "row", "stays", "repeat"]
    )
    deduped_df = drop_near_duplicates(documents, block_sets=block_sets)
    assert deduped_df.columns == documents.columns
    classes = {(class_id, size) for _, class_id, size, _ in brute_force(ROWS)}
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        class_id for class_id, _ in classes
    )


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    tile_dfs = []
    find_candidates = jaccard_join._candidates
    monkeypatch.setattr(
        jaccard_join,
        "_candidates",
        lambda df, cfg: tile_dfs.append(df) or find_candidates(df, cfg),
    )
    rows = [(n, edited(generate_text(600), 1, seed=n)) for n in range(200)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            create_documents_df(spark, rows), block_sets=10
        ).collect()
    ] == [0]
    assert sum(df.count() for df in tile_dfs) <= 3 * SimilarityConfig().bands * len(
        rows
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    pair_mask = np.array([[False, True], [False, False]])

    def count_candidates(num_shared_words):
        for seed in range(150):
            words = generate_text(104, seed).split()
            signatures = compute_minhash_signatures(
                compute_shingle_sets(
                    pa.array([" ".join(words), " ".join(words[:num_shared_words])]), 5
                ),
                160,
            )
            shared_bands = np.flatnonzero(
                (signatures[0] == signatures[1]).reshape(32, 5).all(axis=1)
            )
            yield len(shared_bands), sum(
                prune_candidates(pair_mask, signatures, band, config).sum()
                for band in shared_bands
            )

    assert {num_retained for _, num_retained in count_candidates(84)} == {1}
    num_shared_bands, num_retained = np.sum(list(count_candidates(44)), axis=0)
    assert num_shared_bands > 20 and num_retained == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
