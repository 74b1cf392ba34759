"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomnights.llm import lstm_crf
from roomnights.llm.corpus import read_documents
from roomnights.llm.pii import find_pii, redact_pii, train_pii_tagger
from roomnights.llm.pii_examples import generate_synthetic_examples
from roomnights.llm.pii_patterns import KINDS, find_pattern_spans
from roomnights.llm.queries import personal_data_spans
from roomnights.llm.span_tagger import Candidate, Span, reconcile
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@d.e",
    ".",
    " ",
    "-",
    "+",
    "+1",
    "(",
    "é",
    "0",
    "25",
    "256",
    "1.2.3",
    "4111",
    "111111111111",
]


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn_sum = sum(
        map(
            int,
            "".join(
                str(int(digit) * (1 + index % 2))
                for index, digit in enumerate(digits[::-1])
            ),
        )
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(
        create_documents_df(
            spark, [(n, generate_text(30, seed=n)) for n in range(200)] + EDGE_CASE_ROWS
        )
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert sorted(find_pattern_spans(text)) == sorted(find_reference_spans(text))


def test_patterns_handle_long_character_runs():
    assert not find_pattern_spans(
        "a" * 10**6 + " " + "1" * 10**5 + ".1.1.1 " + "@" * 10**5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm_crf.init_weights(tags=3, hidden=4, embedding=3, random=rng)
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in weights.items()
    }
    codes = rng.integers(90, 100, (6, 2))
    tags = rng.integers(3, size=(6, 2))
    loss, gradients = lstm_crf.compute_loss_and_gradients(weights, codes, tags)
    for name, values in weights.items():
        perturbation = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = lstm_crf.compute_loss_and_gradients(
            weights | {name: values + perturbation}, codes, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("bias", [0, 1000])
def test_inference_emissions_match_training_even_with_saturated_gates(bias):
    rng = np.random.default_rng(2)
    weights = lstm_crf.init_weights(tags=3, hidden=4, embedding=3, random=rng)
    weights["gates"][:, ::3, -1] -= bias
    codes = rng.integers(lstm_crf.ALPHABET, size=(40, 5))
    direction_scores = weights["output"] @ np.stack(
        [hidden for *_, hidden in lstm_crf._iter_bilstm_steps(weights, codes)]
    )
    expected = direction_scores[:, 0] + direction_scores[::-1, 1] + weights["bias"]
    assert lstm_crf.compute_emissions(weights, codes) == pytest.approx(
        expected, abs=1e-5
    )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, (5, 3, 300))
    transitions = rng.normal(0, 1, (3, 3)) + 3 * np.eye(3)
    emissions[:, 0] += np.linspace(0, 6, 300)
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (
        lstm_crf.viterbi_decode(emissions, transitions)
        == paths[path_scores.argmax(axis=0)].T
    ).all()


def test_reconcile_maximizes_total_score_and_merges_truncated_spans():
    conflicting = [
        Candidate(Span("card", 0, 30), 10),
        Candidate(Span("phone", 0, 12), 6),
        Candidate(Span("ip", 14, 30), 7),
    ]
    truncated = [
        Candidate(Span("email", 40, 90), 5, is_cut=True),
        Candidate(Span("email", 70, 120), 4, is_cut=True),
    ]
    assert reconcile(conflicting + truncated) == [
        ("phone", 0, 12),
        ("ip", 14, 30),
        ("email", 40, 120),
    ]


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    examples = generate_synthetic_examples(
        generate_text(3000, seed=999).split(), 500, seed=1
    )
    predicted = {
        (n, span)
        for n, spans in enumerate(tagger.find([text for text, _ in examples]))
        for span in spans
    }
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        f"{generate_text(40)[:length]} (202) 555-0147 {generate_text(30)}"
        for length in range(1, 200)
    ]
    predicted = replace(tagger, window=96, overlap=48).find(texts)
    assert predicted == [
        [("phone", length + 1, length + 15)] for length in range(1, 200)
    ]


def test_detects_trailing_span_regardless_of_text_length_and_batching(tagger):
    lengths = [
        end - 15 + shift for end in range(256, 2049, 256) for shift in (-1, 0, 1)
    ]
    texts = [f"{generate_text(500)[:length]} (202) 555-0147" for length in lengths]
    expected = [[("phone", length + 1, length + 15)] for length in lengths]
    assert tagger.find(texts) == [tagger.find([text])[0] for text in texts] == expected
    assert tagger.find([]) == []


def test_tagger_redacts_pii_missed_by_patterns_without_false_positives(spark, tagger):
    cases = {
        "write to kim.lo@example.org today": "write to [EMAIL] today",
        "or to kim [at] example [dot] org instead": "or to [EMAIL] instead",
        "😀 ring 202-555-0147 at noon": "😀 ring [PHONE] at noon",
        "from +1 (202) 555-0147 192.0.2.17 again": "from [PHONE] [IP] again",
        "host 2001:db8:85a3::8a2:7334 is down": "host [IP] is down",
        "pay with 4111.1111.1111.1111 now": "pay with [CARD] now",
        "order 4111111111111112 of 2024-03-07, version 3.11.2": "order 4111111111111112 of 2024-03-07, version 3.11.2",
    }
    redacted_df = redact_pii(
        create_documents_df(spark, enumerate(cases)), tagger
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_fully_redacts_email_with_partial_pattern_match(spark, tagger):
    texts = [
        f"write to {name}@example.org today"
        for name in ("josé.lo", "müller", "ana.muñoz")
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    assert {row.text for row in redact_pii(documents_df, tagger).collect()} == {
        "write to [EMAIL] today"
    }
    for row in find_pii(documents_df, tagger).collect():
        assert [
            span[:3] for span in row.spans if span.by_pattern
        ] == find_reference_spans(texts[row.doc_id])


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), ["row", "spans"]
    )
    assert Counter(redact_pii(documents_df, tagger).collect()) == Counter(
        documents_df.collect()
    )
    assert [row.spans for row in find_pii(documents_df, tagger).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert find_pii(documents_df.limit(0), tagger).isEmpty()


def test_query_reports_all_pattern_spans(spark, medium_dir):
    texts = dict(read_documents(spark, medium_dir)["doc_id", "text"].collect())
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            not row.spans or re.search("[0-9]", texts[row.doc_id])
        )
