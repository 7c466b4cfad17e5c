"""Test that retrying partially completed tasks does not change results. The data is synthetic.

Local mode only retries tasks if the master URL sets maxFailures, so this runs in a subprocess.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

from pyspark import TaskContext

from lotwatch.llm import exact_dedup, mixing, sharding, simhash, warc
from lotwatch.llm.conversation_repair import repair_conversations, repair_report
from lotwatch.llm.phrase_counts import PartitionSizes, count_phrases
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.session import build_session
from tests.compare import assert_rows


def fail_on_first_attempt(df, marker_path):
    """Pass rows through unchanged, but fail each task's first attempt after a few batches."""

    def inject_failure(batches):
        for index, batch in enumerate(batches):
            if index == 3 and not TaskContext.get().attemptNumber():
                marker_path.touch()
                raise OSError("lost on purpose")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def archived(docs):
    folder = new_scratch_dir(docs.sparkSession, "warc")
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    warc.write_archives(
        warc.page_chunks(pages, chunk_bytes=8), folder, archive_bytes=2000
    )
    records = warc.record_index(
        warc.read_archives(warc.list_archives(docs.sparkSession, folder))
    )
    return records.selectExpr("record_id", "headers['warc-type']", "payload_digest")


def repaired(docs):
    turns = docs.selectExpr(
        "doc_id % 2 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return repair_report(repair_conversations(turns, part_bytes=2000))


def counted(docs):
    return count_phrases(
        docs.withColumnRenamed("source", "lang"), 3, 2, PartitionSizes(40, 100)
    ).phrases


JOBS = {
    "shards": lambda docs: sharding.shuffle_into_shards(docs, 3),
    "copies": exact_dedup.drop_exact_duplicates,
    "near copies": simhash.near_duplicate_groups,
    "mix": lambda docs: mixing.mix_sources(
        docs, mixing.source_rates(docs, mixing.named_weights({"0": 3}, 1))
    ),
    "archives": archived,
    "repairs": repaired,
    "phrases": counted,
}


def results_with_and_without_failures(folder: Path) -> list[tuple[list, list]]:
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with build_session(
        "retries", "local[4,3]", settings
    ) as spark, ThreadPoolExecutor() as pool:
        docs = spark.range(0, 60, 1, 2).selectExpr(
            "id AS doc_id",
            "concat('made up text ', id % 41) AS text",
            "string(id % 3) AS source",
        )

        def run_with_and_without_failures(name):
            inputs = docs, fail_on_first_attempt(docs, folder / name)
            return tuple(list(map(tuple, JOBS[name](df).collect())) for df in inputs)

        return list(pool.map(run_with_and_without_failures, JOBS))


def test_task_retries_do_not_change_results(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(results_with_and_without_failures, tmp_path).result()
    for name, (baseline, retried) in zip(JOBS, results):
        assert baseline and (tmp_path / name).exists(), name
        assert_rows(retried, baseline)
