"""Predefined queries that run the corpus operators on a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import (
    collocations,
    decontamination,
    exact_dedup,
    main_text,
    mixing,
    phrase_counts,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from lotwatch.llm.labelled import in_fold
from lotwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources.tables import read_table

SHINGLE_WORDS = 3
BIT_RADIUS = 2
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WINDOW_WORDS = 10
PHRASE_WORDS = 3
MIN_PHRASE_COUNT = 10
PHRASES_PER_LANGUAGE = 2000


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, BIT_RADIUS)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its text size and CRC-32.

    The shards are balanced by row count (the ``law`` column), so ``grown_shard`` does not apply.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, DOCUMENTS), SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for the base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mixing.plan_mix(docs, mix_rates(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, then read back each record's metadata."""
    chunks = warc.page_chunks(read_table(spark, data_dir, PAGES))
    archives = warc.write_archives(chunks, new_scratch_dir(spark, "warc"))
    return warc.record_index(warc.read_archives(archives)).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(original_headers['page-id']) AS refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs, items = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.find_overlap(docs, items, WINDOW_WORDS).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
        "overlap.longest_match",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, one block per line."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, PAGES))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = quality.score_quality(docs, quality_model(docs, data_dir))
    return _select_predictions(scored, _quality_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top bigram and trigram collocations per language, with their counts."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    counts = phrase_counts.count_phrases(docs, PHRASE_WORDS, MIN_PHRASE_COUNT)
    scored = collocations.score_collocations(counts)
    return collocations.top_collocations(scored, PHRASES_PER_LANGUAGE)


def quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on ``docs`` using the training labels in ``data_dir``."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", _quality_held_out()
    )
    return quality.fit_quality_model(docs, labels)


def mix_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source sampling rates that preserve corpus size under the default weights."""
    return mixing.source_rates(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), 1.0, MAX_REPEATS
    )


def _quality_held_out() -> Column:
    return in_fold(3, 1)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    training_labels = read_table(spark, data_dir, LABELS).filter(~held_out)
    return training_labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
