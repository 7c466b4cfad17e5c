"""Compute and verify Rabin-Karp fingerprints for all word n-grams in a chunk of text.

Given the polynomial prefix hashes of a chunk's bytes, hashing any substring takes one subtraction
and one multiplication (Karp and Rabin, IBM J. Res. Dev. 1987). Fingerprints can collide, so n-grams
are compared word by word before they are counted.

In *normalised* text, each word is followed by a single space, or by a line feed if it is the last
word of its segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE, _END = b" \n"
_NORMALISATION_TABLE = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + b"\n" * 9).lower()

# Arithmetic is modulo 2**64, where odd numbers have a multiplicative inverse.
_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Prefix hashes are computed in blocks of this size so that one table of powers can be reused.
_BLOCK_BYTES = 1 << 15


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_BASE, exponent, 1 << 64))


# Precomputed powers of the base, for exponents 1, 2, 3, ... and 0, -1, -2, ... respectively.
_POWERS = np.cumprod(np.full(_BLOCK_BYTES, _power(1)))
_INVERSES = np.cumprod(np.full(_BLOCK_BYTES, _power(-1))) * _power(1)


def normalise_text(text: bytes) -> bytes:
    """Lower-case ASCII; delimit words at spaces and tabs, and segments at .,;:!? and line breaks."""
    codes = np.frombuffer((text + b"\n").translate(_NORMALISATION_TABLE), np.uint8)
    is_segment_end = codes == _END
    in_word = (codes != _SPACE) & ~is_segment_end
    keep_mask = in_word | np.roll(in_word, 1)
    normalised = codes[keep_mask]
    segment_ends = np.flatnonzero(is_segment_end)
    segment_ends -= np.searchsorted(np.flatnonzero(~keep_mask), segment_ends, "right")
    normalised[segment_ends[segment_ends >= 0]] = _END
    return normalised.tobytes()


def cut(text: bytes, chunk_bytes: int, max_words: int) -> Iterator[tuple[bytes, int]]:
    """Split normalised text into chunks of about ``chunk_bytes``, yielding (chunk, word count).

    Each chunk overlaps the next by enough words to complete the n-grams that start in it. The word
    count excludes this overlap.
    """
    tail_pattern, start = (
        re.compile(rb"([^ \n]*.)(?:[^ \n]+.){0,%d}" % (max_words - 1), re.DOTALL),
        0,
    )
    while start < len(text):
        tail = tail_pattern.match(text, min(start + chunk_bytes, len(text)) - 1)
        end = tail.end(1)
        yield text[start : tail.end()], sum(
            text.count(sep, start, end) for sep in (_SPACE, _END)
        )
        start = end


def split_lines(text: bytes | pa.Buffer | np.ndarray) -> pa.Array:
    """Split text into a zero-copy array of lines, keeping the trailing line feeds."""
    return _stretches(text, np.flatnonzero(np.frombuffer(text, np.uint8) == _END))


def _stretches(
    text: bytes | pa.Buffer | np.ndarray, inclusive_ends: np.ndarray
) -> pa.Array:
    offsets = np.r_[0, inclusive_ends + 1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Ngrams:
    """A chunk's n-grams, indexed from 0, excluding any that start in the overlap or span segments."""

    def __init__(self, text: bytes, num_words: int, max_words: int):
        self._codes = np.frombuffer(text, np.uint8)
        self._max_words = max_words
        self._ends = np.flatnonzero((self._codes == _SPACE) | (self._codes == _END))
        self._starts = np.r_[0, self._ends[:-1] + 1]
        has_next = self._codes[self._ends] == _SPACE
        starts_by_size = [np.arange(num_words)]
        for size in range(1, max_words):
            starts_by_size.append(
                starts_by_size[-1][has_next[starts_by_size[-1] + size - 1]]
            )
        self._first = np.concatenate(starts_by_size)
        self._last = np.concatenate(
            [starts + offset for offset, starts in enumerate(starts_by_size)]
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram's bytes, consistent across chunks."""
        start_hashes, end_hashes, inverse_powers = self._prefixes()
        hashes = end_hashes[self._last]
        hashes -= start_hashes[self._first]
        hashes *= inverse_powers[self._first]
        hashes ^= (hashes >> 32) ^ np.uint64(seed)
        hashes *= _HASH_MULTIPLIER
        return hashes

    def verified_counts(
        self, ngram_ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count n-grams grouped by fingerprint, checking for hash collisions.

        ``group_ids`` must be numbered without gaps. Each n-gram is compared word by word with its
        group's representative. Returns n-gram IDs and their counts: one entry per representative,
        plus an entry with count 1 for each colliding occurrence.
        """
        representatives = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
        representatives[group_ids] = ngram_ids
        word_lines = np.where(self._codes == _SPACE, np.uint8(_END), self._codes)
        word_ids = split_lines(word_lines).dictionary_encode().indices.to_numpy()
        starts = self._first[ngram_ids]
        rep_starts = self._first[representatives][group_ids]
        last_offsets = self._last[ngram_ids] - starts
        is_match = last_offsets == self._last[representatives][group_ids] - rep_starts
        for i in range(self._max_words):
            same_word = word_ids.take(starts + i, mode="clip") == word_ids.take(
                rep_starts + i, mode="clip"
            )
            is_match &= same_word | (last_offsets < i)
        collisions = ngram_ids[~is_match]
        counts = np.bincount(group_ids[is_match], minlength=len(representatives))
        return (
            np.r_[representatives, collisions],
            np.r_[counts, np.ones_like(collisions)],
        )

    def spelt(self, ngram_ids: np.ndarray) -> pa.Array:
        """Return the text of the given n-grams, each terminated by a line feed."""
        first = self._first[ngram_ids]
        sizes = self._last[ngram_ids] + 1 - self._first[ngram_ids]
        word_indices = np.repeat(first + sizes - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        words = _stretches(self._codes, self._ends).take(word_indices)
        text = np.frombuffer(words.buffers()[2], np.uint8).copy()
        text[
            np.cumsum(self._ends[self._last[ngram_ids]] + 1 - self._starts[first]) - 1
        ] = _END
        return split_lines(text)

    def _prefixes(self) -> np.ndarray:
        """Return the prefix hashes at each word's start and end, and the word's inverse power.

        The inverse power is ``base ** -start``, which makes the hash of a substring starting at
        that byte independent of its position. No per-byte state is retained, so memory use does
        not depend on word length.
        """
        start_hashes, end_hashes, inverse_powers = result = np.empty(
            (3, len(self._ends)), np.uint64
        )
        prefix = np.zeros(_BLOCK_BYTES + 1, np.uint64)
        for offset in range(0, len(self._codes), _BLOCK_BYTES):
            block, span = self._codes[offset:][:_BLOCK_BYTES], (
                offset,
                offset + _BLOCK_BYTES,
            )
            prefix[0] = prefix[-1]
            prefix[1:][: len(block)] = _POWERS[: len(block)] * _power(offset) * block
            np.cumsum(prefix, out=prefix)
            start_slice, end_slice = (
                slice(*bounds.searchsorted(span))
                for bounds in (self._starts, self._ends)
            )
            starts = self._starts[start_slice] - offset
            start_hashes[start_slice], inverse_powers[start_slice] = prefix[
                starts
            ], _INVERSES[starts] * _power(-offset)
            end_hashes[end_slice] = prefix[self._ends[end_slice] - offset]
        return result
