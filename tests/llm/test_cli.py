"""End-to-end tests for the corpus CLI. All chat turns, URLs and texts are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lotwatch.llm import cli
from lotwatch.llm.tables import CONVERSATIONS, DOCUMENTS, PAGES
from tests.rows import arrow, as_tuples


@pytest.fixture
def run(spark, tmp_path):
    def invoke(table, rows, *args):
        input_table = arrow(table, (dict(zip(table.columns, row)) for row in rows))
        pq.write_table(input_table, tmp_path / f"{table.name}.parquet")
        cli.main(
            list(map(str, [*args, "--data", tmp_path, "--output", tmp_path / "out"])),
            spark,
        )

    return invoke


def read_output_rows(tmp_path, table_name, columns):
    rows = pq.read_table(tmp_path / "out" / f"{table_name}.parquet").to_pylist()
    return sorted(as_tuples(rows, columns.split()))


def test_repair_conversations_uses_custom_edit_costs(run, tmp_path):
    turns = [(1, 0, "user", "Hello."), (1, 5, "user", "Anyone?")]
    run(CONVERSATIONS, turns, "repair-conversations", "--insert-cost", 1)
    assert read_output_rows(tmp_path, "repair_report", "gaps cost audit") == [
        (4, 2, "KIKI")
    ]
    assert read_output_rows(tmp_path, "conversations", "turn role text") == [
        *((0, "user", "Hello."), (1, "assistant", "")),
        *((2, "user", "Anyone?"), (3, "assistant", "")),
    ]


def test_filter_urls_applies_rules_and_blocklist_files(run, tmp_path):
    rules_path = tmp_path / "rules.txt"
    blocklist_path = tmp_path / "blocked.txt"
    rules_path.write_text("# adverts\n0.0.0.0 ads.example\nallow ads.example/about\n")
    blocklist_path.write_text(" https://www.news.example/b/ \n\n")
    urls = [
        "x.ads.example/",
        "ads.example/about-us",
        "news.example/a",
        "news.example/b",
    ]
    pages = [(page_id, f"http://{url}") for page_id, url in enumerate(urls)]
    run(PAGES, pages, "filter-urls", "--rules", rules_path, "--blocked", blocklist_path)
    assert read_output_rows(tmp_path, "pages", "page_id") == [(1,), (2,)]


def test_invalid_rule_fails_before_writing_output(run, tmp_path):
    (tmp_path / "rules.txt").write_text("blok ads.example\n")
    with pytest.raises(ValueError, match="blok ads.example"):
        run(PAGES, [], "filter-urls", "--rules", tmp_path / "rules.txt")
    assert not (tmp_path / "out").exists()


def test_existing_output_is_not_overwritten(run, tmp_path):
    (tmp_path / "out" / "pages.parquet").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        run(PAGES, [(1, "http://news.example/")], "filter-urls")


def test_mine_collocations_respects_min_count_and_top(run, tmp_path):
    docs = [(1, "Red wine. red wine, red car; red car! a car", "en")]
    run(DOCUMENTS, docs, "mine-collocations", "--min-count", 2, "--top", 1)
    assert read_output_rows(tmp_path, "collocations", "lang rank phrase score") == [
        ("en", 1, "red wine", 500_000)
    ]
