"""Score document quality with a k-nearest-neighbours classifier over latent semantic analysis (LSA) embeddings.

Each text is a bag of hashed terms: words and word-shape bigrams, which capture capitalisation, symbols and
repeated words in any language. The first pass over the corpus aggregates document frequencies and the term Gram
matrix, whose top eigenvectors define the embedding space. The embeddings of a bounded sample of labelled documents
are broadcast, and the second pass compares every document against all of them in blocks. Text is never shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from roomnights.llm.batches import (
    Batches,
    EncodedWords,
    to_bytes_and_offsets,
    hash_strings,
    map_batches,
    mix_bits,
    split_words,
    slice_by_text_size,
)
from roomnights.llm.corpus import sample_by_hash, select_id_and_text
from roomnights.scratch import materialize

_WORD_TERMS, _SHAPE_TERMS = 512, 256
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS
_BLOCK_ROWS = 64

# A word's shape is the character classes of its first and last bytes. Lowercase letters and unlisted bytes are class 0.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_BYTE_TO_CHAR_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars.encode()))
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
)
_REPEATED_WORD, _TEXT_START, _SHAPES = range(
    (len(_CHAR_CLASSES) + 1) ** 2, (len(_CHAR_CLASSES) + 1) ** 2 + 3
)

# Unit vectors quantized at this scale have exact dot products, so identical vectors tie regardless of batching.
_QUANTIZATION_SCALE = 2.0**25


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the LSA ``projection`` matrix and the ``vectors`` and ``labels`` of the training documents."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        vectors = embed(texts, self.projection)
        kth = max(0, len(self.labels) - neighbours)
        for start in range(0, len(vectors) if len(self.labels) else 0, _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            for row, similarity in enumerate(cosines, start):
                min_similarity = max(
                    np.partition(similarity, kth)[kth], np.finfo(float).tiny
                )
                if len(nearest := np.flatnonzero(similarity >= min_similarity)):
                    scores[row] = (
                        similarity[nearest]
                        @ self.labels[nearest]
                        / similarity[nearest].sum()
                    )
        return scores.clip(0, 1)


def fit_neighbour_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_384,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit the LSA projection on all ``documents`` and embed those with a ``label`` of 0 or 1 in ``labels``.

    To bound the model size, at most ``max_labelled`` training documents are sampled by id hash. Null labels and
    labels for null or unknown ids are ignored. An id with multiple labels uses their mean, and an id with
    multiple texts is represented by one of them.
    """
    texts = select_id_and_text(documents)
    projection = _fit_lsa_projection(texts, dimensions)
    valid_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_by_hash(
        materialize(valid_labels, "labels"), "doc_id", max_labelled
    )

    def embed_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            vectors = [vector.tobytes() for vector in embed(batch["text"], projection)]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], "vector": vectors}
            )

    labelled = texts.join(broadcast(materialize(sampled_labels, "voters")), "doc_id")
    embedded = map_batches(
        labelled, embed_batches, "doc_id long, label double, vector binary"
    )
    training_set = (
        embedded.groupBy("doc_id", "label")
        .agg(F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = np.frombuffer(b"".join(training_set["vector"].to_pylist())).reshape(
        len(training_set), projection.shape[1]
    )
    return NeighbourModel(projection, vectors, training_set["label"].to_numpy())


def score_documents(
    documents: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the cosine-weighted mean label of its nearest neighbours.

    The score depends only on the full text, so duplicate rows and null ids are scored normally. All neighbours
    tied for the k-th rank are included. A null or empty text has no neighbours and gets the mean training label,
    or 0.5 if there are no labels. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.scores(batch["text"], neighbours),
                }
            )

    return map_batches(
        select_id_and_text(documents), score_batches, "doc_id long, score double"
    )


def embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return a quantized unit vector for each text, or a zero vector if the text has no words."""
    vectors = compute_term_weights(texts) @ projection
    return (
        np.round(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
            * _QUANTIZATION_SCALE
        )
        / _QUANTIZATION_SCALE
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, which damps common terms and gives unit norm."""
    words = split_words(texts)
    word_terms = (
        hash_strings(pc.ascii_lower(words.vocabulary)) % np.uint64(_WORD_TERMS)
    ).astype(np.int64)
    row_offsets = np.repeat(np.arange(len(texts)) * _NUM_TERMS, np.diff(words.bounds))
    flat_indices = np.concatenate(
        [
            row_offsets + word_terms[words.codes],
            row_offsets + _WORD_TERMS + _hash_shape_bigrams(words),
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        len(texts), _NUM_TERMS
    )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _hash_shape_bigrams(words: EncodedWords) -> np.ndarray:
    """Hash each word's shape together with the shape of the preceding word."""
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    data = np.append(data, np.uint8(0))
    shapes = (
        _BYTE_TO_CHAR_CLASS[data[offsets[:-1]]] * (len(_CHAR_CLASSES) + 1)
        + _BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]]
    )[words.codes]
    is_first = np.zeros(len(shapes) + 1, bool)
    is_first[words.bounds] = True
    shapes[(words.codes == np.roll(words.codes, 1)) & ~is_first[:-1]] = _REPEATED_WORD
    bigrams = (
        np.where(is_first[:-1], _TEXT_START, np.roll(shapes, 1)) * _SHAPES + shapes
    )
    bigram_to_term = mix_bits(np.arange(_SHAPES**2, dtype=np.uint64)) % np.uint64(
        _SHAPE_TERMS
    )
    return bigram_to_term.astype(np.int64)[bigrams]


def _fit_lsa_projection(texts: DataFrame, dimensions: int) -> np.ndarray:
    """Return a matrix that applies IDF weights, then projects onto the weighted corpus's top right singular vectors."""
    stats = _compute_corpus_stats(texts)
    gram_matrix = stats[:_NUM_TERMS]
    doc_frequencies = stats[_NUM_TERMS]
    n_documents = stats[_NUM_TERMS + 1]
    idf = 1 + np.log((1 + n_documents) / (1 + doc_frequencies))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(idf, idf))
    eigenvectors = eigenvectors * (eigenvalues > 1e-9 * eigenvalues[-1])
    return idf[:, None] * eigenvectors[:, ::-1][:, :dimensions]


def _compute_corpus_stats(texts: DataFrame) -> np.ndarray:
    """Return the term Gram matrix followed by a row of document frequencies and a row of document counts.

    Each task computes a partial matrix. The rows are merged in parallel, so the driver collects only one matrix.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = np.zeros((_NUM_TERMS + 2, _NUM_TERMS))
        for batch in slice_by_text_size(batches):
            weights = compute_term_weights(batch["text"])
            totals += np.vstack(
                [
                    weights.T @ weights,
                    np.count_nonzero(weights, axis=0),
                    np.full(_NUM_TERMS, len(weights)),
                ]
            )
        yield _matrix_rows_to_batch(
            {row_index: row for row_index, row in enumerate(totals) if row.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for batch in batches:
            for row_index, values in zip(
                batch["number"].to_pylist(), batch["values"], strict=True
            ):
                totals[row_index] += np.frombuffer(values.as_buffer())
        yield _matrix_rows_to_batch(totals)

    schema = "number int, values binary"
    matrix = np.zeros((_NUM_TERMS + 2, _NUM_TERMS))
    for row in map_batches(
        map_batches(texts, compute_partial_sums, schema).repartition("number"),
        merge_partial_sums,
        schema,
    ).collect():
        matrix[row["number"]] = np.frombuffer(row["values"])
    return matrix


def _matrix_rows_to_batch(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([row.tobytes() for row in rows.values()], pa.binary())
    return pa.record_batch(
        {"number": pa.array(list(rows), pa.int32()), "values": values}
    )
