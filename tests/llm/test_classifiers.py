"""Tests for the quality and toxicity classifiers: scoring, edge cases and held-out accuracy.

The junk text and the insult "zorblat" are synthetic.
"""

import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import quality, queries, toxicity
from lotwatch.llm.labelled import labelled_examples
from lotwatch.llm.tables import DOCUMENTS, LABELS
from lotwatch.sources.tables import INT, LONG, Table
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)
from tests.rows import make_df, load

MARKS = Table("marks", dict(doc_id=LONG, label=INT))


def marks(spark, *pairs):
    return make_df(
        spark, MARKS, *(dict(doc_id=doc_id, label=label) for doc_id, label in pairs)
    )


def make_junk_text(seed):
    text = generate_text(seed, 40)
    return (text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:5] * 40)[
        seed % 3
    ]


def held_out_recall_by_label(scores, data_dir, label_col, num_folds, held_out_fold):
    """Validate the scored rows and return held-out recall for labels 0 and 1."""
    rows_by_id = {row.doc_id: row for row in scores.collect()}
    assert rows_by_id.keys() == {doc["doc_id"] for doc in load(data_dir, DOCUMENTS)}
    for doc_id, held_out, score, predicted in rows_by_id.values():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labelled_rows = [
        (label_row[label_col], rows_by_id[label_row["doc_id"]])
        for label_row in load(data_dir, LABELS)
    ]
    return [
        np.mean(
            [
                row.predicted == label
                for true_label, row in labelled_rows
                if row.held_out and true_label == label
            ]
        )
        for label in (0, 1)
    ]


def test_quality_held_out_recall(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    assert min(held_out_recall_by_label(scores, sample_dir, "quality", 3, 1)) > 0.92


def test_toxicity_held_out_recall_with_and_without_clean_padding(
    spark, large_dir, monkeypatch
):
    score_fn, models = toxicity.score_toxicity, []
    monkeypatch.setattr(
        toxicity,
        "score_toxicity",
        lambda df, model: models.append(model) or score_fn(df, model),
    )
    scores = queries.toxicity_scores(spark, large_dir)
    clean_recall, toxic_recall = held_out_recall_by_label(
        scores, large_dir, "toxic", 5, 0
    )
    assert clean_recall > 0.99 and toxic_recall > 0.85

    texts = {doc["doc_id"]: doc["text"] for doc in load(large_dir, DOCUMENTS)}
    held_out_texts = ([], [])
    for label_row in load(large_dir, LABELS):
        if zlib.crc32(b"%d" % label_row["doc_id"]) % 5 == 0:
            held_out_texts[label_row["toxic"]].append(texts[label_row["doc_id"]])
    rng, rows = random.Random(1), []
    for text in held_out_texts[1]:
        padding = "\n".join(rng.sample(held_out_texts[0], 200))[:150_000]
        rows += make_document_rows([padding, f"{padding}\n{text}"])
    scored_df = score_fn(documents(spark, rows), *models)
    flagged = scored_df.filter("score >= 0.5").select("doc_id").collect()
    assert flagged.count((0,)) / len(held_out_texts[1]) <= 0.05
    assert flagged.count((1,)) / len(held_out_texts[1]) >= toxic_recall - 0.05


def test_labelled_examples_drops_invalid_labels_and_limits_sample_size(spark):
    docs = documents(
        spark,
        [*make_document_rows("abcd"), dict(doc_id=0, text="z"), dict(text="no id")],
    )
    labels = marks(spark, (0, 0), (0, 1), (1, None), (2, 7), (3, 0), (9, 1), (None, 1))
    assert_rows(labelled_examples(docs, labels, 5), [(0, 1, "z"), (3, 0, "d")])
    assert labelled_examples(docs, labels, 1).count() == 1


def test_knn_scores_match_brute_force_cosine_ranking():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 4))
    terms = rng.normal(size=(30, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = quality.QualityModel(
        np.eye(4), vectors, rng.integers(2, size=50).astype(float)
    )
    for doc, score in zip(terms, quality.knn_scores(model, terms, 5)):
        nearest = sorted(zip(vectors @ doc / np.linalg.norm(doc), model.labels))[-5:]
        assert score == pytest.approx(
            sum(sim * label for sim, label in nearest) / sum(sim for sim, _ in nearest)
        )


def test_quality_scores_match_reference_svd_and_knn(spark):
    texts = [
        make_junk_text(n) if n % 3 == 0 else generate_text(n, 10 + n) for n in range(70)
    ]
    labels = np.array([int(n % 3 > 0) ^ (n % 7 == 0) for n in range(40)])
    docs = documents(spark, make_document_rows(texts))
    model = quality.fit_quality_model(
        docs, marks(spark, *enumerate(labels.tolist())), dimensions=6
    )

    terms = np.array([quality.term_vector(text.encode()) for text in texts], float)
    tfidf = terms * (1 + np.log(41 / (1 + np.count_nonzero(terms[:40], axis=0))))
    latent = tfidf @ np.linalg.svd(tfidf[:40], full_matrices=False)[2][:6].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    for doc_id, score in (
        quality.score_quality(docs, model, 5).select("doc_id", "score").collect()
    ):
        nearest = sorted(zip(latent[:40] @ latent[doc_id], labels))[-5:]
        expected = sum(sim * label for sim, label in nearest) / sum(
            sim for sim, _ in nearest
        )
        assert score == pytest.approx(expected, abs=1e-4)


def test_knn_includes_all_tied_neighbours():
    model = quality.QualityModel(
        np.eye(2), np.eye(2)[[0, 0, 0, 0, 1]], np.array([1.0, 0, 0, 0, 1])
    )
    assert quality.knn_scores(model, np.array([[3.0, 0], [0, 0]]), 1).tolist() == [
        0.25,
        0.4,
    ]


def test_quality_model_drops_junk_and_scores_edge_cases(spark):
    texts = [
        make_junk_text(seed) if seed % 2 else generate_text(seed, 40)
        for seed in range(80)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + make_document_rows(texts)).withColumn(
        "score", F.lit("own")
    )
    model = quality.fit_quality_model(
        docs, marks(spark, *((n, 1 - n % 2) for n in range(60)))
    )
    scores = quality.score_quality(docs, model).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 80 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[blank_id] for blank_id in (-10, -9, -8)] == [0.5] * 3
    filtered_df = quality.drop_low_quality(docs, model)
    expected = [(doc_id, "own") for doc_id in range(0, 80, 2)]
    assert_rows(filtered_df.filter("doc_id >= 0").select("doc_id", "score"), expected)
    assert_colliding_columns_preserved(filtered_df)


def test_ngram_buckets_are_per_word_and_independent_of_chunking(monkeypatch):
    padded = [" élan ", " of ", " extraordinary "]
    ngrams = {
        w[i : i + n] for w in padded for n in range(3, 9) for i in range(len(w) - n + 1)
    }
    unchunked = toxicity.ngram_buckets("Élan, OF extraordinary élan!".encode())
    assert len(unchunked) == len(ngrams)
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 5)
    assert (
        toxicity.ngram_buckets("extraordinary of élan".encode()).tolist()
        == unchunked.tolist()
    )


def reference_ngrams(text):
    """Yield the start offset and hash bucket of every character n-gram in each padded word."""
    padded_text = f" {text.lower()} "
    for word in re.finditer("[0-9a-z\x80-\U0010ffff]+", padded_text):
        padded_word = f" {word[0]} "
        for start in range(len(padded_word)):
            hash_value = 0
            for size, char in enumerate(
                padded_word[start : start + toxicity.LONGEST], 1
            ):
                hash_value = (
                    (hash_value >> 15 ^ hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
                )
                if size >= toxicity.SHORTEST:
                    yield word.start() - 1 + start, hash_value >> 10


def test_toxicity_scores_match_reference_passage_scoring(spark, monkeypatch):
    step = toxicity.PASSAGE_STEP
    rng = random.Random(4)
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 3 * step)
    sizes = [
        0,
        1,
        30,
        *(n * step + delta for n in (1, 2, 3, 4, 7) for delta in (-3, -2, -1, 90)),
    ]
    texts = [generate_text(size, 600).replace("ka ", "KA, ")[:size] for size in sizes]
    weights = {
        bucket: rng.gauss(0, 0.1)
        for _, bucket in reference_ngrams(generate_text(1, 150))
    }
    model = toxicity.ToxicityModel(
        np.array([*weights]), np.array([*weights.values()]), -1.0
    )

    def reference_score(text):
        ngrams = list(reference_ngrams(text))
        starts = range(0, max(len(text) + 2 - step, 1), step)
        passages = (
            {b for offset, b in ngrams if start <= offset < start + 2 * step}
            for start in starts
        )
        return 1 / (
            1 + math.exp(1 - max(sum(weights.get(b, 0) for b in p) for p in passages))
        )

    scored_df = toxicity.score_toxicity(
        documents(spark, make_document_rows(texts)), model
    )
    assert_rows(
        scored_df.select("doc_id", "score"), enumerate(map(reference_score, texts))
    )


def test_log_count_ratios_use_smoothed_counts(spark):
    rows = [(1, "a b"), (1, "a a c"), (0, "b"), (0, "b"), (0, "b"), (0, "c")]
    ratios = toxicity.log_count_ratios(
        spark.createDataFrame(rows, "label int, text string"), 0
    )
    expected = {b"a": math.log(2.5 / 0.5), b"b": math.log(1.5 / 3.5), b"c": 0.0}
    assert_rows(
        ratios,
        [
            (int(toxicity.ngram_buckets(word)[0]), ratio)
            for word, ratio in expected.items()
        ],
    )


def test_detects_insult_at_end_of_long_text(spark):
    texts = [generate_text(seed, 40) + " zorblat" * (seed % 2) for seed in range(40)]
    held_out_rows = make_document_rows(
        [generate_text(1, 90_000) + " ZORBLAT!", "you zorblats"], 100
    )
    docs = documents(
        spark, EDGE_CASE_ROWS + make_document_rows(texts) + held_out_rows
    ).withColumn("score", F.lit("own"))
    model = toxicity.fit_toxicity_model(
        docs, marks(spark, *((n, n % 2) for n in range(40)))
    )
    scored_df = toxicity.score_toxicity(docs, model)
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 42
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        *range(1, 40, 2),
        100,
        101,
    }
    assert_colliding_columns_preserved(scored_df)


@pytest.mark.parametrize(
    "fit, score, after_one_label",
    [
        (quality.fit_quality_model, quality.score_quality, 1.0),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity, 2 / 3),
    ],
)
def test_handles_insufficient_training_data(spark, fit, score, after_one_label):
    docs = documents(spark, make_document_rows([None, "some words"]))
    empty_df = DOCUMENTS.empty(spark)
    empty_model = fit(empty_df, marks(spark))
    assert score(empty_df, empty_model).collect() == []
    assert_rows(score(docs, empty_model).select("score"), [(0.5,)] * 2)
    single_class_model = fit(docs, marks(spark, (0, 1)))
    assert_rows(
        score(docs, single_class_model).select("score"), [(after_one_label,)] * 2
    )
