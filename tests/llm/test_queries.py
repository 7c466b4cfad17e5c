"""Test the predefined queries against reference SQL and check their physical plans."""

import re

import pyarrow.parquet as pq
import pytest

from lotwatch.llm import quality, queries, queries_sql, toxicity
from lotwatch.llm.tables import DOCUMENTS
from tests.compare import Result, assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.rows import arrow


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, tmp_path, sample_dir):
    rows_by_id = {row["doc_id"]: row for row in EDGE_CASE_ROWS if row.get("doc_id")}
    pq.write_table(
        arrow(DOCUMENTS, rows_by_id.values()), tmp_path / "documents.parquet"
    )
    return sample_dir if request.param == "sample" else str(tmp_path)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    result = Result.of(queries.exact_duplicates(spark, corpus_dir))
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, corpus_dir)


def test_source_targets_match_reference_sql(spark, corpus_dir):
    mix = queries.source_mix(spark, corpus_dir)
    result = Result.of(mix.select("doc_id", "size", "source_size", "target"))
    assert_matches_sql(result, queries_sql.SOURCE_TARGETS, corpus_dir)
    assert mix.where(
        "taken > 3 * size OR abs(copies - target / source_size) >= 1"
    ).isEmpty()


@pytest.mark.parametrize(
    "query, text_shuffles, python_steps",
    [
        (queries.shard_assignment, 1, 0),
        (queries.exact_duplicates, 0, 0),
        (queries.secret_spans, 0, 0),
        (queries.source_mix, 0, 0),
        (queries.benchmark_overlap, 0, 1),
        (queries.page_main_text, 0, 1),
    ],
)
def test_plan_has_no_extra_text_shuffles_or_python_operators(
    spark, small_dir, capsys, query, text_shuffles, python_steps
):
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:text|html)#", plan)) == text_shuffles
    )
    assert len(re.findall(r"\(\d+\) \w*(?:Python|Arrow|Pandas)", plan)) == python_steps
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "query, module, fit, held_out",
    [
        (
            queries.quality_scores,
            quality,
            "fit_quality_model",
            "crc32(string(doc_id)) % 3 = 1",
        ),
        (
            queries.toxicity_scores,
            toxicity,
            "fit_toxicity_model",
            "crc32(string(doc_id)) % 5 = 0",
        ),
    ],
)
def test_held_out_labels_are_excluded_from_training(
    spark, small_dir, monkeypatch, query, module, fit, held_out
):
    def check_labels_and_abort(docs, labels):
        assert labels.where(held_out).isEmpty() and not labels.isEmpty()
        raise InterruptedError

    monkeypatch.setattr(module, fit, check_labels_and_abort)
    with pytest.raises(InterruptedError):
        query(spark, small_dir)
