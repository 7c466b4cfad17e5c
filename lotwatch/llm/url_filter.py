"""Filter pages by URL with allow and block rules.

A URL list contains rules, each covering a host, its subdomains and a path prefix, plus individually
blocked pages. Each URL is expanded into a few lookup keys: its canonical form, and its host
suffixes combined with its path prefixes. Blocked Bloom filters prune most keys during the scan,
and an exact hash join resolves the rest.

Host suffixes are probed first, and only those that may have a rule are combined with path prefixes.
A URL on an unlisted host therefore costs one probe per label, however varied the rule paths are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.llm.blocked_bloom import (
    BlockedBloomFilter,
    BloomFilteredTable,
    BloomFilterSize,
)
from lotwatch.llm.urls import canonical_url, extract_host, lower_ascii, extract_path
from lotwatch.scaling.workspace import written_table

ALLOW, BLOCK = "allow", "block"

# A verdict or hosts-file sinkhole address, then a host and path prefix, then a comment.
_RULE_LINE_PATTERN = r"""(?x) \A \uFEFF? \s*+
    (?: (?: (allow|block) | 0\.0\.0\.0 | 127\.0\.0\.1 ) (?:\s++|\z) )?+
    (?: \*?\. )? ([^\s/?\#!*|^]++) (?<!:) (/[^\s?\#]*+)? (?: \s++ \#.* | \s* ) \z"""


class UrlList(NamedTuple):
    """Compiled blocked pages and rules, with the rules' hosts, label counts and path lengths."""

    pages: BloomFilteredTable
    rules: BloomFilteredTable
    hosts: BlockedBloomFilter
    label_counts: list[int]
    path_lengths: list[int]


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse ``host``, ``path`` and ``verdict`` from the ``value`` column of a text rule list.

    Accepts "allow example.net/en/" and "block example.net"; the verdict defaults to block.
    Hosts-file entries such as "0.0.0.0 ads.example" also block. A leading "*." or "." is stripped.
    Null lines, blank lines and comments starting with # or ! are skipped. Malformed lines are
    returned with a null host so that they can be reported; ``compile_url_list`` ignores them.
    """
    verdict, host, path = (
        F.regexp_extract("value", _RULE_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    return lines.filter(~F.col("value").rlike(r"\A\uFEFF?\s*+([#!]|\z)")).select(
        F.nullif(host, F.lit("")).alias("host"),
        path.alias("path"),
        F.when(verdict == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.col("value").alias("line"),
    )


def compile_url_list(
    rules: DataFrame,
    blocked_pages: DataFrame,
    filter_size: BloomFilterSize = BloomFilterSize(),
) -> UrlList:
    """Compile ``rules`` (``host``, ``path``, ``verdict``) and ``blocked_pages`` (``url``).

    Both tables may be of any size, including empty. A null path is treated as empty and matches
    every path. Rules with no host or a verdict other than allow or block are ignored, as are URLs
    with no host. Entries are deduplicated, and block takes precedence when verdicts conflict.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    host = lower_ascii(F.col("host"))
    path = F.nvl("path", F.lit(""))
    # The struct's field order determines rule precedence.
    entry = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        F.concat(host, path).alias("rule"),
    )
    rule_sizes = F.size(F.split(host, r"\.")), F.length(path)
    page_entries = blocked_pages.select(canonical_url(F.col("url")), F.lit(BLOCK))
    return UrlList(
        BloomFilteredTable.of(page_entries.toDF("key", "entry"), filter_size),
        BloomFilteredTable.of(
            valid_rules.select(_rule_key(host, path), entry).toDF("key", "entry"),
            filter_size,
        ),
        BlockedBloomFilter.of(
            written_table(valid_rules.select(host.alias("key")).distinct()), filter_size
        ),
        *map(sorted, valid_rules.select(*map(F.collect_set, rule_sizes)).first()),
    )


def classify_urls(pages: DataFrame, url_list: UrlList) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    A rule matches URLs on its host or any subdomain that start with its path prefix. The longest
    rule applies, with ties broken by the longer host. If no rule matches, ``rule`` is null and the
    page is blocked if its ``canonical_url`` equals that of a blocked page.

    A null URL, or one without ://, has an empty host and path and is allowed. URLs are never
    truncated, and duplicate rows are preserved. Existing columns with the four output names are
    overwritten. Empty input produces empty output.
    """
    result_col = unique_column_name(pages, "_judged")
    url = F.col("url")
    new_columns = dict(host=extract_host(url), path=extract_path(url))
    new_columns |= {field: F.col(result_col)[field] for field in ("rule", "verdict")}
    return (
        _judged(pages, url_list, result_col).withColumns(new_columns).drop(result_col)
    )


def drop_blocked(pages: DataFrame, url_list: UrlList) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    result_col = unique_column_name(pages, "_judged")
    return (
        _judged(pages, url_list, result_col)
        .filter(F.col(result_col)["verdict"] == ALLOW)
        .drop(result_col)
    )


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat_ws("#", host, path)


def _int_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<int>")


def _judged(pages: DataFrame, url_list: UrlList, result_col: str) -> DataFrame:
    temp_cols = host_col, path_col, keys_col, rule_col, page_verdict_col = [
        unique_column_name(pages, name)
        for name in ("_host", "_path", "_keys", "_rule", "_listed")
    ]

    def extract_host_suffix(label_count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(host_col), F.lit("."), -label_count
        )

    def build_rule_keys(suffix: Column) -> Column:
        lengths = F.filter(
            _int_array_literal(url_list.path_lengths),
            lambda length: length <= F.length(path_col),
        )
        return F.transform(
            lengths, lambda length: _rule_key(suffix, F.left(path_col, length))
        )

    url = F.col("url")
    suffixes = F.transform(
        _int_array_literal(url_list.label_counts), extract_host_suffix
    )
    salt_cols = [name for name in ("page_id", "url") if name in pages.columns]
    df = pages.withColumns({host_col: extract_host(url), path_col: extract_path(url)})
    candidate_suffixes = url_list.hosts.possible_hits(F.array_distinct(suffixes))
    rule_keys = F.flatten(F.transform(candidate_suffixes, build_rule_keys))
    page_keys = F.array_compact(F.array(canonical_url(url)))
    lookups = (url_list.rules, rule_keys, rule_col), (
        url_list.pages,
        page_keys,
        page_verdict_col,
    )
    for lookup_table, lookup_keys, output_col in lookups:
        # Spark fails if it inlines the keys into the probe. A one-element explode prevents that.
        df = df.withColumn(keys_col, F.explode(F.array(lookup_keys)))
        df = lookup_table.greatest_entry(df, F.col(keys_col), output_col, salt_cols)
    verdict = F.coalesce(
        F.col(rule_col)["verdict"], F.col(page_verdict_col), F.lit(ALLOW)
    )
    result = F.struct(F.col(rule_col)["rule"].alias("rule"), verdict.alias("verdict"))
    return df.withColumn(result_col, result).drop(*temp_cols)
