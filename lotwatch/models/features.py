"""Shared model utilities: the holdout split, title features and the training pipeline."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import fold_case

# About a fifth of the vehicles are scored but excluded from training, so that every run can be
# evaluated. Splitting by VIN keeps each vehicle in the same set from day to day.
HELD_OUT = "right(vin, 1) IN ('0', '1')"

# Number of feature hashing buckets. Hashing bounds the model size without dropping any terms.
TERM_BUCKETS = 1 << 20


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(fold_case(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def label_terms(*column_groups: Sequence[str], prefix: str = "") -> Column:
    """Build one term per group of label columns, such as ``model/trim=Rav4/XLE``."""
    terms = []
    for columns in column_groups:
        values_sql = ", ".join(
            f"coalesce(CAST({name} AS STRING), '?')" for name in columns
        )
        terms.append(
            f"concat('{prefix}{'/'.join(columns)}=', concat_ws('/', {values_sql}))"
        )
    return F.expr(f"array({', '.join(terms)})")


def with_title_terms(classified_df: DataFrame) -> DataFrame:
    """Add ``title_terms``: the title's unigrams, bigrams and rule-based labels.

    The n-grams capture what the rules miss: drivetrain, more specific trims and misspelt makes.
    """
    bigrams = F.expr(
        "transform(_words, (word, i) -> concat_ws(' ', word, get(_words, i + 1)))"
    )
    terms = F.concat("_words", bigrams, label_terms(["year"], ["model", "trim"]))
    tokenised_df = classified_df.withColumn(
        "_words", words(F.expr("coalesce(title, '')"))
    )
    return tokenised_df.withColumn("title_terms", terms).drop("_words")


def _with_buckets(df: DataFrame) -> DataFrame:
    buckets_sql = (
        f"transform(terms, term -> string(pmod(xxhash64(term), {TERM_BUCKETS})))"
    )
    return df.withColumn("buckets", F.expr(buckets_sql))


def fit(
    estimator: Estimator, train_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Fit on the ``terms`` array column and ``numeric_cols``, and return a scoring function.

    Every hash bucket seen in training becomes a feature. Omitting empty buckets does not change
    the coefficients, but avoids summing a million zeros in each solver iteration.
    """
    vectorizer = CountVectorizer(
        inputCol="buckets",
        outputCol="term_flags" if numeric_cols else "features",
        vocabSize=TERM_BUCKETS,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["term_flags", *numeric_cols], outputCol="features"
    )
    stages = (
        [vectorizer, assembler, estimator] if numeric_cols else [vectorizer, estimator]
    )
    model = Pipeline(stages=stages).fit(_with_buckets(train_df))
    return lambda df: model.transform(_with_buckets(df))
