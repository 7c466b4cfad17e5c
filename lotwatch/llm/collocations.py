"""Mine collocations: phrases whose components rarely occur independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.phrase_counts import PhraseCounts
from lotwatch.scaling.joins import lookup_join, salted_join
from lotwatch.scaling.ordering import add_row_numbers

# Use decimals to keep the products exact when they exceed 64 bits.
_WEAKEST_SPLIT_SQL = """array_min(zip_with(firsts, rests, (first, rest) -> struct(
    CAST(a AS DECIMAL(38)) * a * 1000000 DIV (CAST(first.count AS DECIMAL(38)) * rest.count) score,
    first.cut,
    first.count AS l,
    rest.count AS r)))"""


def score_collocations(
    counts: PhraseCounts, subsumption_percent: int = 50
) -> DataFrame:
    """Score every phrase of two or more words in the output of ``count_phrases``.

    ``a`` is the phrase count and ``n`` the word count of its ``lang``. For a two-way split, ``l`` and
    ``r`` are the subphrase counts and ``score`` is floor(1,000,000 * a * a / (l * r)). The earliest
    split with the lowest score is used. A phrase is dropped if a longer phrase containing it has
    at least ``subsumption_percent`` percent of its count. Empty input returns no rows.
    """
    subphrases_df = (
        counts.phrases.filter("contains(phrase, ' ')")
        .selectExpr("lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words")
        .withColumn("cut", F.expr("explode(sequence(1, words - 1))"))
        .withColumn("is_first", F.expr("explode(array(true, false))"))
        .withColumn(
            "side",
            F.expr("substring_index(phrase, ' ', if(is_first, cut, cut - words))"),
        )
        .drop("words")
    )
    # A subphrase is at least as frequent as its phrase, so it always has a count.
    subphrase_counts_df = counts.phrases.withColumnRenamed("phrase", "side")
    split_counts_sql = (
        "sort_array(collect_list(struct(cut, count)) FILTER (WHERE {} is_first))"
    )
    splits_df = (
        salted_join(
            subphrases_df, subphrase_counts_df, ["lang", "side"], "inner", ["phrase"]
        )
        .groupBy("lang", "phrase")
        .agg(
            F.max("a"),
            F.expr(split_counts_sql.format("")),
            F.expr(split_counts_sql.format("NOT")),
        )
        .toDF("lang", "phrase", "a", "firsts", "rests")
    )
    # The most frequent phrase containing another is one word longer, so the splits already cover it.
    superphrase_counts_df = (
        subphrases_df.filter("contains(side, ' ')")
        .groupBy("lang", "side")
        .agg(F.max("a"))
    )
    scored_df = (
        splits_df.join(
            superphrase_counts_df.toDF("lang", "phrase", "longer"),
            ["lang", "phrase"],
            "left",
        )
        .filter(f"longer IS NULL OR 100 * longer < {subsumption_percent} * a")
        .selectExpr("lang", "phrase", "a", f"{_WEAKEST_SPLIT_SQL} AS weakest")
    )
    return lookup_join(
        scored_df, counts.totals, ["lang"], "inner", ["phrase"]
    ).selectExpr(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "words AS n", "weakest.score"
    )


def top_collocations(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language, with a ``rank`` by score, count, then byte order.

    Ranks are computed in sorted blocks, so no single task receives all phrases of a language.
    """
    keyed_df = scored_df.withColumn("order", F.expr("array(-score, -a)"))
    ranked_df = add_row_numbers(keyed_df, ["lang"], ["order", "phrase"], "rank")
    return ranked_df.filter(F.col("rank") <= top_n).select(
        "lang", "rank", *scored_df.columns[1:]
    )
