"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios.

Following Wang and Manning (ACL 2012), each feature is a binary n-gram indicator multiplied by the
log ratio of its frequency in toxic and clean texts, and a linear model is fitted on these features.
Counting and fitting are distributed. Hashing n-grams into a fixed space bounds the model size.

The model scores short, overlapping passages, and a text gets its maximum passage score. Clean text
therefore cannot dilute a toxic passage or accumulate into a high score, however long it is.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotwatch.llm.batches import iter_utf8_texts
from lotwatch.llm.labelled import labelled_examples
from lotwatch.scaling.workspace import written_table

SHORTEST, LONGEST = 3, 8

# Stride between passages, in characters. Each passage is twice this long.
PASSAGE_STEP = 256

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Chunk size chosen so that a passage index and a bucket can be packed into 32 bits.
_CHARS_AT_ONCE = PASSAGE_STEP << 32 - _BUCKET_BITS
_ROWS_AT_ONCE = 1024
_VECTOR = to_arrow_type(VectorUDT.sqlType())
_LESSON = pa.struct(dict(label=pa.int32(), weight=pa.float64(), features=_VECTOR))
_SPACE = ord(" ")
_WORDS_ONLY = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
)


class ToxicityModel(NamedTuple):
    """A log-odds weight for each of the ``buckets``, and the intercept (log-odds of blank text)."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: bytes) -> np.ndarray:
    """Return the distinct n-gram hash buckets of a text's lower-cased, space-padded words."""
    padded = _normalise_and_pad(text)
    unique_buckets = np.zeros(0, np.uint32)
    for start in range(0, len(padded), _CHARS_AT_ONCE):
        _, buckets = _hash_ngrams(padded[start : start + _CHARS_AT_ONCE + LONGEST])
        unique_buckets = _distinct(unique_buckets, buckets)
    return unique_buckets


class PassageFeaturizer:
    """Maps each passage of a text to the subset of ``buckets`` whose n-grams start in it."""

    def __init__(self, buckets: np.ndarray):
        self._feature_of = np.full(_BUCKETS, -1, np.int32)
        self._feature_of[buckets] = np.arange(len(buckets))

    def sums(self, text: bytes, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each passage's features. Every text has at least one passage."""
        chunks = self._stretches(text)
        return np.concatenate(
            [np.bincount(rows, values[cols], n) for n, rows, cols in chunks]
        )

    def features(self, text: bytes, indices: Collection[int]) -> dict[int, np.ndarray]:
        """Map each passage index in ``indices`` to that passage's sorted feature indices."""
        result, start = {}, 0
        for size, rows, cols in self._stretches(text):
            result |= {
                i: cols[rows == i - start] for i in indices if start <= i < start + size
            }
            start += size
        return result

    def _stretches(self, text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each bounded chunk's passage count and distinct (passage, feature) index pairs."""
        padded = _normalise_and_pad(text)
        for start in range(0, max(len(padded) - PASSAGE_STEP, 1), _CHARS_AT_ONCE):
            num_chars = min(_CHARS_AT_ONCE + PASSAGE_STEP, len(padded) - start)
            num_passages = max((num_chars - 1) // PASSAGE_STEP, 1)
            offsets, buckets = _hash_ngrams(padded[start : start + num_chars + LONGEST])
            features = self._feature_of[buckets]
            valid = np.flatnonzero((features >= 0) & (offsets < num_chars))
            steps, features = offsets[valid] // PASSAGE_STEP, features[valid]
            passages = np.maximum(steps - 1, 0), np.minimum(steps, num_passages - 1)
            pairs = _distinct(
                *((p << _BUCKET_BITS | features).astype(np.uint32) for p in passages)
            )
            yield num_passages, pairs >> _BUCKET_BITS, pairs & _BUCKETS - 1


def _normalise_and_pad(text: bytes) -> str:
    return f" {text.translate(_WORDS_ONLY).decode(errors='replace').lower()} "


def _hash_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash bucket of each n-gram that lies within one padded word."""
    codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    offsets = []
    ngram_hashes = []
    hashes = codes * _MULTIPLIER
    is_word_char = codes != _SPACE
    within_word = np.ones(len(codes) - 1, bool)
    for size in range(2, LONGEST + 1):
        hashes = (hashes[:-1] >> 15 ^ hashes[:-1] ^ codes[size - 1 :]) * _MULTIPLIER
        if size >= SHORTEST:
            within_word = within_word[:-1] & is_word_char[size - 2 : -1]
            offsets += within_word.nonzero()
            ngram_hashes.append(hashes[offsets[-1]])
    return np.concatenate(offsets), np.concatenate(ngram_hashes) >> 32 - _BUCKET_BITS


def _distinct(*parts: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(parts))
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def _select_training_passages(scores: np.ndarray, label: int) -> dict[int, int]:
    """Select a labelled text's training passages, mapping passage index to sample weight.

    In a toxic text, only the highest-scoring passage can be assumed toxic. In a clean text, every
    passage is clean: passages are ranked by score and split into strata that triple in size, each
    represented by its median passage.
    """
    ranked = np.argsort(-scores, kind="stable").tolist()
    weights = {}
    start = 0
    while start < (1 if label else len(ranked)):
        end = min(3 * start or 1, len(ranked))
        weights[ranked[(start + end - 1) // 2]] = end - start
        start = end
    return weights


def log_count_ratios(examples: DataFrame, min_evidence: float) -> DataFrame:
    """Compute the log-count ``ratio`` of each ``bucket`` that discriminates between the classes.

    Counts are document frequencies, smoothed by one pseudocount split in proportion to the class
    totals. Ratios with a G statistic below ``min_evidence`` are treated as zero and omitted.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros((2, _BUCKETS), np.int32)
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), iter_utf8_texts(batch["text"])
            ):
                doc_freq[label, ngram_buckets(text)] += 1
        seen = np.flatnonzero(doc_freq[0] | doc_freq[1])
        yield pa.record_batch([seen, *doc_freq[:, seen]], ["bucket", "clean", "toxic"])

    partial = examples.mapInArrow(count_buckets, "bucket long, clean int, toxic int")
    counts = written_table(
        partial.groupBy("bucket").sum("clean", "toxic").toDF(*partial.columns)
    )
    clean_total, toxic_total = counts.groupBy().sum("clean", "toxic").first()
    prior = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)
    g_statistic = sum(
        2
        * count
        * F.log(F.greatest(count, F.lit(1)) / ((counts.toxic + counts.clean) * prob))
        for count, prob in ((counts.toxic, prior), (counts.clean, 1 - prior))
    )
    ratio = F.log1p(counts.toxic / prior) - F.log1p(counts.clean / (1 - prior))
    return counts.where(g_statistic >= min_evidence).select(
        "bucket", ratio.alias("ratio")
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_evidence: float = 6.63,
    penalty: float = 0.003,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are used, as selected by ``labelled_examples``. Texts are weighted to
    balance the classes, and every passage of a clean text carries that text's full weight. The
    default ``min_evidence`` is the 1% significance level; ``penalty`` is the L2 regularisation
    strength. If either class is missing or no n-gram is significant, the model predicts the
    smoothed mean label for every text.
    """
    examples = labelled_examples(docs, labels, max_examples).select("label", "text")
    counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    ratio_table = log_count_ratios(examples, min_evidence).toArrow().sort_by("bucket")
    buckets = ratio_table["bucket"].to_numpy()
    ratios = ratio_table["ratio"].to_numpy()
    if not len(buckets) or not all(counts.values()):
        return ToxicityModel(
            buckets[:0], ratios[:0], math.log((counts[1] + 1) / (counts[0] + 1))
        )

    broadcast_ratios = docs.sparkSession.sparkContext.broadcast((buckets, ratios))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_buckets, values = broadcast_ratios.value
        featurizer = PassageFeaturizer(feature_buckets)

        def to_rows(label: int, text: bytes) -> Iterator[tuple]:
            weights = _select_training_passages(featurizer.sums(text, values), label)
            for passage, indices in featurizer.features(text, weights).items():
                vector = dict(
                    type=0, size=len(feature_buckets), indices=indices.view(np.int32)
                )
                yield label, float(weights[passage]), dict(
                    vector, values=values[indices]
                )

        for batch in batches:
            pairs = zip(batch["label"].to_pylist(), iter_utf8_texts(batch["text"]))
            for rows in batched(
                (row for pair in pairs for row in to_rows(*pair)), _ROWS_AT_ONCE
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _LESSON))

    schema = StructType.fromDDL("label int, weight double").add("features", VectorUDT())
    class_weight = F.lit(sum(counts.values()) / 2) / F.get(
        F.lit([counts[0], counts[1]]), "label"
    )
    samples = examples.mapInArrow(extract_features, schema)
    training = written_table(
        samples.withColumn("weight", samples.weight * class_weight)
    )
    # Standardising the features would undo the log-count ratio scaling.
    params = dict(
        weightCol="weight", regParam=penalty, standardization=False, maxIter=60
    )
    fitted = LogisticRegression(**params).fit(training)
    return ToxicityModel(
        buckets, ratios * fitted.coefficients.toArray(), fitted.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over a text's passages, without a shuffle.

    The score depends only on the text, which is never truncated. Texts are split into overlapping
    passages of ``2 * PASSAGE_STEP`` characters, and a shorter text is a single passage. Null, empty
    and blank texts are scored from the intercept alone, and duplicate rows get the same score. An
    existing ``score`` column is overwritten. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = ToxicityModel(*broadcast_model.value)
        featurizer = PassageFeaturizer(fitted.buckets)
        max_sums = (
            featurizer.sums(text, fitted.weights).max()
            for text in iter_utf8_texts(texts)
        )
        log_odds = fitted.intercept + np.fromiter(max_sums, float)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn("score", score("text"))
