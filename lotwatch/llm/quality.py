"""Score text quality with k-nearest neighbours over latent semantic analysis (LSA) vectors.

Terms include words and, because low quality shows more in formatting than in vocabulary,
character-class trigrams and repetition features. The IDF-weighted term matrix of the labelled texts
is reduced to its top singular vectors (Deerwester et al., JASIS 1990). The labelled vectors are
broadcast, and documents are compared with all of them in batches.
"""

from __future__ import annotations

import string
import zlib
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.llm.batches import iter_utf8_texts
from lotwatch.llm.labelled import labelled_examples

# Character classes ("shapes"). Lower-case letters and all non-ASCII bytes map to class 0.
_SHAPES = (
    string.punctuation,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
)
_SHAPE_OF = bytes(
    max(
        (shape for shape, chars in enumerate(_SHAPES, 1) if chr(code) in chars),
        default=0,
    )
    for code in range(256)
)
_SHAPE_TERMS = 8**3
_WORD_TERMS = 1024
_LENGTH_TERMS = 16
_REPEAT_TERMS = 6
_TERMS = _SHAPE_TERMS + _WORD_TERMS + _LENGTH_TERMS + _REPEAT_TERMS

_DOCS_PER_BLOCK = 128
_TIE = 1e-9


class QualityModel(NamedTuple):
    """The LSA projection matrix, with the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_vector(text: bytes) -> np.ndarray:
    """Return the square root of each term's relative frequency within its feature group.

    Blank text returns a zero vector.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(_TERMS, np.float32)
    shapes = np.frombuffer((b"\n%b\n" % text).translate(_SHAPE_OF), np.uint8).astype(
        np.uint16
    )
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.splitlines()
    adjacent_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    trigrams = np.sort(hashes[2:] ^ hashes[1:-1] << 13 ^ hashes[:-2] << 26)
    trigram_repeats = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    distinct_line_bytes = sum(map(len, set(lines)))
    feature_groups = (
        np.bincount(
            shapes[:-2] << 6 | shapes[1:-1] << 3 | shapes[2:], minlength=_SHAPE_TERMS
        ),
        np.bincount(hashes % _WORD_TERMS, minlength=_WORD_TERMS),
        np.bincount(np.minimum(lengths, _LENGTH_TERMS) - 1, minlength=_LENGTH_TERMS),
        np.array([adjacent_repeats, len(words) - adjacent_repeats]),
        np.array([trigram_repeats, len(words) - trigram_repeats]),
        np.array([sum(map(len, lines)) - distinct_line_bytes, distinct_line_bytes]),
    )
    return np.sqrt(
        np.concatenate([counts / counts.sum() for counts in feature_groups]),
        dtype=np.float32,
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the documents that have a 0/1 ``label`` in ``labels``, joined on ``doc_id``.

    ``labelled_examples`` selects at most ``max_examples`` documents. This bounds the data collected
    to the driver (6 KB per example) and the broadcast size (8 bytes per example per dimension).
    Returns an empty model if there are no examples.
    """

    @F.arrow_udf("binary")
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [term_vector(text).tobytes() for text in iter_utf8_texts(texts)],
            pa.binary(),
        )

    examples = labelled_examples(docs, labels, max_examples)
    rows = sorted(
        examples.select("doc_id", "label", vectorise("text")).toLocalIterator(True)
    )
    label_values = np.array([row.label for row in rows], np.float64)
    term_matrix = np.frombuffer(b"".join(row[2] for row in rows), np.float32).reshape(
        -1, _TERMS
    )
    del rows

    doc_freq = np.count_nonzero(term_matrix, axis=0)
    active_terms = np.flatnonzero(doc_freq)
    idf = 1 + np.log((1 + len(term_matrix)) / (1 + doc_freq[active_terms]))
    gram = (term_matrix.T @ term_matrix)[np.ix_(active_terms, active_terms)] * np.outer(
        idf, idf
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[
        -dimensions:
    ]
    projection = np.zeros((_TERMS, len(top_components)))
    projection[active_terms] = idf[:, None] * eigenvectors[:, top_components]
    blocks = np.array_split(term_matrix, len(term_matrix) // _DOCS_PER_BLOCK + 1)
    vectors = np.concatenate([_l2_normalise(block @ projection) for block in blocks])
    return QualityModel(projection, vectors, label_values)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7, result: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1: the cosine-weighted mean label of the nearest examples.

    The score depends only on the text, taken as a whole. Examples tied with the last of the
    ``neighbours`` are also included. Texts with no similar example, including null, empty and blank
    texts, get the mean training label, or 0.5 if the model is empty. Duplicate rows get the same
    score. An existing column named by ``result`` is overwritten. Empty input gives empty output.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        scores = [np.zeros(0)]
        for block in batched(map(term_vector, iter_utf8_texts(texts)), _DOCS_PER_BLOCK):
            scores.append(knn_scores(local_model, np.array(block), neighbours))
        return pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on the score.
    return docs.withColumn(
        result, F.arrow_udf(score_batch, "double").asNondeterministic()("text")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, result=score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def knn_scores(
    model: QualityModel, features: np.ndarray, neighbours: int
) -> np.ndarray:
    """Score a block of term vectors using their exact cosine similarity to every example."""
    if not len(model.labels):
        return np.full(len(features), 0.5)
    similarities = _l2_normalise(features @ model.projection) @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    cutoffs = np.maximum(np.partition(similarities, kth)[:, kth] - _TIE, _TIE)
    doc_idx, example_idx = np.divmod(
        np.flatnonzero(similarities >= cutoffs[:, None]), len(model.labels)
    )
    weights = similarities[doc_idx, example_idx]
    weight_sums = np.bincount(doc_idx, weights, len(features))
    label_sums = np.bincount(
        doc_idx, weights * model.labels[example_idx], len(features)
    )
    return np.divide(
        label_sums,
        weight_sums,
        out=np.full(len(features), model.labels.mean()),
        where=weight_sums > 0,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), _TIE)
