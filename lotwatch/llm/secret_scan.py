"""Secret scanning with a trigram index, in pure Spark SQL.

Each rule's regex is compiled to a Boolean trigram query. Evaluating that query against the
postings yields the candidate documents for the rule, and the regex runs only on those.
A rule with no required trigram falls back to a full scan.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.llm.trigram_query import MATCH_ALL, Query, trigram_query
from lotwatch.scaling.bloom import sparse_join


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    The secret is the full match, or capture group ``group``, which must end where the match ends.
    Secrets shorter than ``min_length`` characters are dropped, but their matches still consume the
    text. If ``length_group`` is set, the length check applies to that group instead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        length_group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Credentials identifiable by a documented prefix or format.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_RANKED_SPANS_TYPE = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def trigram_postings(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index with one (``trigram``, ``doc_id``) row per distinct trigram per text.

    ASCII letters are lower-cased. ``only`` restricts the index to the trigrams that known rules
    need. Persist the full index, sorted by trigram, to support rules added later.
    """
    pattern = "(?s)(?=(...))" if only is None else _build_trigram_pattern(sorted(only))
    trigrams = F.regexp_extract_all("text", F.lit(pattern), 1)
    lowercased = F.transform(
        F.array_distinct(trigrams),
        lambda trigram: F.translate(
            trigram, string.ascii_uppercase, string.ascii_lowercase
        ),
    )
    return docs.select(
        F.explode(F.array_distinct(lowercased)).alias("trigram"), "doc_id"
    )


def find_candidate_docs(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with one flag per query in ``meets``.

    Each document's postings are aggregated into a bitmap of a few integers, which allows partial
    aggregation before the shuffle. The queries are then evaluated against the bitmap.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    numbered = postings.filter(F.col("trigram").isin(trigrams)).withColumn(
        "number", (F.array_position(F.lit(trigrams), F.col("trigram")) - 1).cast("int")
    )
    bitmaps = numbered.groupBy("doc_id").agg(
        *(
            F.expr(
                f"bit_or(if(number div 64 = {word}, shiftleft(1L, number), 0)) AS held{word}"
            )
            for word in range(len(trigrams) // 64 + 1)
        )
    )

    def to_expr(term: str | Query) -> Column:
        if isinstance(term, str):
            word, bit = divmod(trigrams.index(term), 64)
            return F.expr(f"getbit(held{word}, {bit}) = 1")
        return reduce(
            operator.and_ if term.needs_all else operator.or_, map(to_expr, term.terms)
        )

    flagged = bitmaps.select("doc_id", F.array(*map(to_expr, queries)).alias("meets"))
    return flagged.filter(F.array_contains("meets", True))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret found.

    The full text is scanned. Offsets are zero-based code point positions, and ``end`` is
    exclusive. Matches of one rule are leftmost and non-overlapping; matches of different rules may
    overlap. Secrets are sorted by start, then by rule order. ``postings`` is a precomputed index of
    ``docs``; if omitted, an index is built for just the trigrams the rules need. Only the text of
    candidate documents is ever shuffled.

    Null and empty texts have no secrets. Each row is verified against its own text, even if its
    doc_id is null or duplicated. An existing ``secrets`` column is overwritten. Empty input
    produces empty output.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    flags_col = unique_column_name(docs, "_meets")
    if indexed:
        if postings is None:
            postings = trigram_postings(
                docs, set().union(*map(Query.trigrams, indexed.values()))
            )
        candidates = find_candidate_docs(postings, list(indexed.values()))
        # Wrap doc_id in a struct to make the join key null-safe.
        flags = candidates.select(F.struct("doc_id"), F.col("meets").alias(flags_col))
        docs = sparse_join(docs, flags, F.struct("doc_id"), "left")

    empty_spans = F.array().cast(_RANKED_SPANS_TYPE)
    rule_spans = [empty_spans]
    for rank, rule in enumerate(rules):
        spans = _find_rule_spans(rule, rank)
        if rule in indexed:
            spans = F.when(F.col(flags_col)[list(indexed).index(rule)], spans)
        rule_spans.append(F.coalesce(spans, empty_spans))
    secrets = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets).drop(flags_col)


def _escape_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _build_trigram_pattern(trigrams: list[str]) -> str:
    """Build a regex that captures every occurrence of the trigrams, ignoring ASCII case.

    A prefilter of three character classes rejects most positions before the alternation is tried.
    """
    classes = ("".join(sorted(set(chars))) for chars in zip(*trigrams))
    prefilter = "".join(
        f"[{''.join(map(_escape_char, cls + cls.upper()))}]" for cls in classes
    )
    return f"(?={prefilter})(?i)(?=({_build_trie_pattern(trigrams)}))"


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words, factoring out common prefixes."""
    if words == [""]:
        return ""
    branches = [
        _escape_char(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _find_rule_spans(rule: SecretRule, rank: int) -> Column:
    """Return the spans of a rule's secrets, or null if the rule has no match.

    Spark returns the matches and the gaps between them but not their offsets, so end offsets are
    computed as a cumulative sum of gap and match lengths.
    """
    pattern = F.lit(rule.pattern)

    def to_span(secret: Column, end: Column) -> Column:
        start = end - F.length(secret)
        fields = dict(start=start, rank=F.lit(rank), end=end, kind=F.lit(rule.kind))
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def null_if_short(span: Column, text: Column) -> Column:
        return F.when(F.length(text) >= rule.min_length, span)

    def build_spans(matches: Column) -> Column:
        def extract(group: int) -> Column:
            return F.regexp_extract_all("text", pattern, group) if group else matches

        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _evaluate_once(lengths.cast("array<bigint>"), _prefix_sums)
        to_check = extract(
            rule.group if rule.length_group is None else rule.length_group
        )
        spans = F.zip_with(
            F.zip_with(extract(rule.group), ends, to_span), to_check, null_if_short
        )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        )

    return _evaluate_once(F.regexp_extract_all("text", pattern, 0), build_spans)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(n log n) with a Hillis-Steele scan."""

    def scan(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.nvl(F.get(acc, i - offset), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int")), numbers, scan
    )
