"""Tests that phrase counts stay exact under hash collisions. The small corpora are synthetic."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import collocations, phrase_counts, queries, queries_sql, rabin_karp
from lotwatch.llm.phrase_counts import PhraseCounts, PartitionSizes, count_phrases
from lotwatch.llm.tables import DOCUMENTS
from tests.compare import Result, assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def reference_counts(text, max_words):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    counts = Counter()
    for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
        words = re.findall(r"[^\x20\x09]+", segment)
        for size in range(1, max_words + 1):
            counts.update(
                " ".join(words[i : i + size]) for i in range(len(words) - size + 1)
            )
    return counts


def reference_top_ngrams(counts, min_count, top_k):
    total_words = sum(count for phrase, count in counts.items() if " " not in phrase)
    candidates = {
        ngram: freq
        for ngram, freq in counts.items()
        if " " in ngram and freq >= min_count
    }
    subsumed = {
        subphrase
        for phrase, freq in candidates.items()
        for subphrase in reference_counts(phrase, phrase.count(" "))
        if 100 * freq >= 50 * counts[subphrase]
    }
    rows = []
    for phrase in candidates.keys() - subsumed:
        freq, gaps = counts[phrase], [gap.start() for gap in re.finditer(" ", phrase)]
        splits = [(counts[phrase[:gap]], counts[phrase[gap + 1 :]]) for gap in gaps]
        left, right = min(
            splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
        )
        rows.append(
            (
                phrase,
                freq,
                left,
                right,
                total_words,
                10**6 * freq * freq // (left * right),
            )
        )
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(rank, *row) for rank, row in enumerate(rows[:top_k], 1)]


@settings(max_examples=300, deadline=None)
@given(
    st.text("aAbÉ\0\xa0  \t.\n\r", max_size=60), st.integers(1, 30), st.integers(1, 4)
)
def test_chunking_preserves_ngram_counts_and_fingerprints(text, chunk_size, max_words):
    counts = Counter()
    verified_counts = Counter()
    fingerprints = {}
    for chunk, num_words in rabin_karp.cut(
        rabin_karp.normalise_text(text.encode()), chunk_size, max_words
    ):
        ngrams = rabin_karp.Ngrams(chunk, num_words, max_words)
        hashes = ngrams.fingerprints(7)
        all_indices = np.arange(len(hashes))
        for line, fingerprint in zip(ngrams.spelt(all_indices).to_pylist(), hashes):
            counts[line.decode()[:-1]] += 1
            assert fingerprints.setdefault(line, fingerprint) == fingerprint
        representatives, occurrences = ngrams.verified_counts(
            all_indices, np.zeros_like(all_indices)
        )
        for line, count in zip(ngrams.spelt(representatives).to_pylist(), occurrences):
            verified_counts[line.decode()[:-1]] += count
    assert counts == verified_counts == reference_counts(text, max_words)


def test_huge_word_has_bounded_memory_use_and_position_independent_fingerprint():
    huge_word = b"x" * 4_000_000
    text = rabin_karp.normalise_text(
        b" ".join([b"a", huge_word, b"a", huge_word, huge_word[:-1] + b"y"])
    )
    tracemalloc.start()
    ngrams = rabin_karp.Ngrams(text, 5, 2)
    hashes = ngrams.fingerprints(7)
    phrases = ngrams.spelt(np.array([5]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * len(text)
    assert hashes[1] == hashes[3] != hashes[4] and hashes[5] == hashes[7] != hashes[6]
    assert phrases.to_pylist() == [b"a " + huge_word + b"\n"]
    assert len(ngrams.spelt(np.arange(0))) == 0


@pytest.mark.parametrize(
    "max_words, sizes",
    [
        (3, PartitionSizes()),
        (
            4,
            PartitionSizes(chunk_bytes=9000, bucket_ngrams=40_000, fingerprint_bits=10),
        ),
    ],
    ids=["one chunk", "small chunks and colliding fingerprints"],
)
def test_counts_and_ranks_match_brute_force(spark, at_scale, max_words, sizes):
    rng = random.Random(2)
    words = "New York new york the of \uff21 \U0001f697 É é a, b. c\n".split(" ")
    rows = EDGE_CASE_ROWS + [
        dict(lang="xx", text="ha " * 300),
        dict(lang="rare", text="once only"),
    ]
    for lang in rng.choices(["en", "en", "de", "", "und", None], k=300):
        rows.append(
            dict(lang=lang, text=" ".join(rng.choices(words, k=rng.randint(0, 40))))
        )
    expected = {}
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        expected.setdefault(lang, Counter()).update(
            reference_counts(row.get("text"), max_words)
        )

    counts = count_phrases(documents(spark, rows), max_words, 3, sizes)
    frequent = [
        (lang, *item)
        for lang in expected
        for item in expected[lang].items()
        if item[1] >= 3
    ]
    assert_rows(counts.phrases, frequent)
    top_df = collocations.top_collocations(collocations.score_collocations(counts), 50)
    assert_rows(
        top_df,
        [
            (lang, *row)
            for lang in expected
            for row in reference_top_ngrams(expected[lang], 3, 50)
        ],
    )


def test_hot_phrase_is_flushed_without_buffering_entire_bucket(monkeypatch):
    def make_row(chunk, *fingerprints):
        packed = np.array(fingerprints, np.uint32).tobytes()
        return dict(
            chunk=chunk, slot=0, prints=packed, counts=bytes([1] * len(fingerprints))
        )

    monkeypatch.setattr(phrase_counts, "_ROWS_HELD", 5)
    rows = iter(
        [
            make_row(0, 1, 2, 7),
            make_row(1, 1),
            *(make_row(n, 7) for n in range(2, 99)),
            make_row(99, 1),
        ]
    )
    pointers = phrase_counts._PhraseCountSteps(3, 3, PartitionSizes()).pointers(rows)
    first_pointer = next(pointers)
    assert rows.__length_hint__() > 90
    masks = {
        pointer["chunk"]: pointer["mask"] for pointer in (first_pointer, *pointers)
    }
    assert masks == {0: b"\xa0", **dict.fromkeys(range(1, 100), b"\x80")}


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = {"x": large_count + 1, "y": large_count, "x y": large_count}
    counts |= {"p": 40, "q": 99, "r": 20, "p q": 20, "q r": 10, "p q r": 10}
    phrases = spark.createDataFrame(
        [("en", *item) for item in counts.items()], ["lang", "phrase"]
    )
    totals = spark.sql("SELECT 'en' AS lang, 5L AS words")
    input_counts = PhraseCounts(phrases.toDF("lang", "phrase", "count"), totals)
    assert_rows(
        collocations.score_collocations(input_counts).drop("lang", "n"),
        [
            ("x y", large_count, large_count + 1, large_count, 999_999),
            ("p q r", 10, 40, 10, 250_000),
        ],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = Result.of(queries.phrase_collocations(spark, sample_dir))
    assert {row.phrase.count(" ") for row in actual.rows} == {1, 2}
    assert_matches_sql(actual, queries_sql.PHRASE_COLLOCATIONS, sample_dir)


def test_empty_input_returns_no_collocations(spark):
    scored_df = collocations.score_collocations(count_phrases(DOCUMENTS.empty(spark)))
    assert collocations.top_collocations(scored_df, 5).collect() == []
