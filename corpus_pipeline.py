"""Pipeline that turns a raw corpus into shuffled training shards.

Each stage takes the session, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name. Texts are never truncated, and empty
input produces empty output. Run it with::

    spark-submit corpus_pipeline.py --data <folder> --output <new folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm import decontamination, mixing, quality, queries, sharding, simhash
from lotwatch.llm.tables import BENCHMARK, DOCUMENTS
from lotwatch.scaling.workspace import written_table
from lotwatch.session import build_session
from lotwatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their nearest labelled neighbours.

    Null or blank texts are assigned the mean label, so they are kept when most labelled examples
    are good. If there are no labels, all documents are kept.
    """
    return quality.drop_low_quality(docs, queries.quality_model(docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null and blank texts form one cluster. Rows with the same id are kept or dropped together, and
    rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.BIT_RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since they may also contain the answer.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    benchmark_df = read_table(spark, sf_dir, BENCHMARK)
    return decontamination.decontaminate(
        docs, benchmark_df, 0, window_words=queries.WINDOW_WORDS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their doc_id.

    Null is treated as a separate source, and sources with no words are excluded.
    """
    return mixing.mix_sources(docs, queries.mix_rates(docs))


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot uniformly at random, independent of its values.

    Existing columns named shard or slot are overwritten.
    """
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
