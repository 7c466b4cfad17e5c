"""Test each pipeline stage's effect on the shards, using a synthetic corpus with known defects."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from lotwatch.scaling.workspace import written_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.rows import arrow


def write_data_dir(path, **rows_by_table):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        pq.write_table(
            arrow(table, rows_by_table.get(table.name, [])),
            path / f"{table.name}.parquet",
        )
    return str(path)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    benchmark_text = generate_text(999, 14)
    clean = [
        dict(doc_id=n, text=generate_text(n + 10, 200), source="ab"[n > 9])
        for n in range(60)
    ]
    low_quality = make_document_rows(
        (generate_text(n, 80).upper().replace(" ", "!! ") for n in range(30)), 100
    )
    duplicates = make_document_rows(
        [clean[0]["text"], clean[1]["text"].replace(" ", "\n", 3)], 200
    )
    contaminated = make_document_rows(
        [f"{generate_text(300, 90)} {benchmark_text} {generate_text(301, 90)}"], 300
    )
    labels = [
        dict(doc_id=n, quality=int(n < 100)) for n in (*range(50), *range(100, 120))
    ]
    data_dir = write_data_dir(
        tmp_path, labels=labels, benchmark=[dict(item_id=1, text=benchmark_text)]
    )

    docs, stage_counts = (
        documents(
            spark, EDGE_CASE_ROWS + clean + low_quality + duplicates + contaminated
        ),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = written_table(stage(spark, docs, data_dir))
        stage_counts.append(
            Counter(row.doc_id for row in docs.filter("doc_id >= 0").collect())
        )

    quality_filtered, deduplicated, decontaminated, mixed, sharded = stage_counts
    assert sorted(quality_filtered.elements()) == [*range(60), 200, 201, 300]
    assert sorted(deduplicated.elements()) == [*range(60), 300]
    assert sorted(decontaminated.elements()) == [*range(60)]
    assert mixed.keys() <= decontaminated.keys() and mixed[0] == 3
    assert sharded == mixed and docs.columns == [*columns, "shard", "slot"]
    shard_sizes = [size for _, size in docs.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1


@pytest.mark.parametrize("good", [0, 3], ids=["mostly junk", "mostly good"])
def test_blank_texts_are_assigned_majority_class(spark, tmp_path, good):
    labels = [dict(doc_id=n, quality=int(n < good)) for n in range(4)]
    blank_rows = EDGE_CASE_ROWS[:3]
    docs = documents(
        spark, blank_rows + make_document_rows(generate_text(n, 30) for n in range(4))
    )
    filtered = corpus_pipeline.keep_good_quality(
        spark, docs, write_data_dir(tmp_path, labels=labels)
    )
    assert_rows(
        filtered.filter("doc_id < 0"), documents(spark, blank_rows if good else [])
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    data_dir = write_data_dir(tmp_path)
    stages = {
        name: partial(stage, spark, sf_dir=data_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert_rows(stages["quality"](docs), docs)
    assert_rows(stages["decontamination"](docs), docs)
    write_data_dir(tmp_path, benchmark=[dict(item_id=1, text="Word"), dict(item_id=2)])
    assert_rows(
        stages["decontamination"](docs), docs.filter("text IS DISTINCT FROM 'word'")
    )

    is_duplicate = "doc_id IN (-9, -8, -20)"
    assert_rows(
        stages["near_duplicates"](docs), docs.filter(f"({is_duplicate}) IS NOT TRUE")
    )
    duplicate_id_docs = docs.filter("doc_id = -20")
    assert_rows(stages["near_duplicates"](duplicate_id_docs), duplicate_id_docs)

    blank_docs = documents(spark, [dict(doc_id=1, source="wordless", text=" ")])
    null_source_docs = docs.filter("source IS NULL")
    assert_rows(stages["mixing"](null_source_docs.union(blank_docs)), null_source_docs)
    assert stages["mixing"](docs).filter("doc_id = -20").count() == 6

    sharded = stages["sharding"](
        docs.selectExpr("*", "'own' AS shard", "'own' AS slot")
    )
    assert_rows(sharded.drop("shard", "slot"), docs)
    assert sharded.filter("shard BETWEEN 0 AND 15 AND slot = 0").count() == len(
        EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_data_dir(tmp_path))
    assert shards.columns == [*DOCUMENTS.columns, "shard", "slot"] and shards.isEmpty()
