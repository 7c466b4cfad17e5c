"""Tests that the CLI invokes each job with the correct arguments."""

import csv
import shlex
from unittest.mock import MagicMock, create_autospec

import pyarrow.parquet as pq
import pytest

from lotwatch import cli
from lotwatch.plans.market_store import attach_store
from tests import odd_market
from tests.rows import arrow


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    def invoke(command):
        paths = dict(data=shlex.quote(small_dir), tmp=shlex.quote(str(tmp_path)))
        cli.main(shlex.split(command.format(**paths)), spark)
        return capsys.readouterr().out

    return invoke


def test_loads_existing_tables_and_exports_report(run, tmp_path):
    run("load --store {tmp}/store --data {data} --in-place")
    run("stream seen-listings --store {tmp}/store --data {data}")
    assert run("show --store {tmp}/store").split() == [
        "listings",
        "price_history",
        "seen_listings",
    ]
    run(
        "publish-reports --store {tmp}/store --output {tmp}/out --day 2025-06-07 --models CRV"
    )
    run(
        "show chosen/market_summary --store {tmp}/out --readable --format csv --to {tmp}/csv"
    )
    (part_file,) = (tmp_path / "csv").glob("part-*")
    rows = list(csv.DictReader(part_file.read_text().splitlines()))
    assert {row["model"] for row in rows} == {"CRV"}
    assert any(row["avg_price"].startswith("$") for row in rows)


def test_query_uses_as_of_date(run):
    assert " 365|" in run("query vehicle_recency --data {data} --as-of 2026-06-07")


def test_nonexistent_store_raises_instead_of_reading_as_empty(run):
    with pytest.raises(KeyError, match="no table listings"):
        run("ingest-pages --store {tmp}/typo --data {data} --output {tmp}/out")
    with pytest.raises(ValueError, match="no listings"):
        run("publish-reports --store {tmp}/typo --day 2025-06-07 --output {tmp}/out")


def test_replaced_tables_are_listed_as_unused_but_not_deleted(run, tmp_path):
    run("refresh-cleaned --store {tmp}")
    (original_folder,) = tmp_path.glob("cleaned_listings/*")
    run("refresh-cleaned --store {tmp}")
    assert run("unused-folders --store {tmp}") == ""
    assert run("unused-folders --store {tmp} --keep 1").split() == [
        f"file:{original_folder}"
    ]
    assert original_folder.exists()


def test_edited_title_rules_apply_to_cleaned_table_and_live_alerts(
    spark, run, tmp_path
):
    run("load --store {tmp}/store --data {data} --in-place")
    edited_rules = run("show-rules --store {tmp}/store").replace(
        '"model": "', '"model": "My '
    )
    (tmp_path / "rules.json").write_text(edited_rules)
    run("refresh-cleaned --store {tmp}/store --rules {tmp}/rules.json")
    assert run("show-rules --store {tmp}/store") == edited_rules
    run("stream deal-alerts --store {tmp}/store --data {data}")
    snapshot = cli.Store(spark, str(tmp_path / "store")).snapshot()
    for name in ("cleaned_listings", "live_deals"):
        assert (
            not snapshot.read(snapshot.table(name))
            .filter("model LIKE 'My %'")
            .isEmpty()
        )


def test_imports_legacy_export_from_folder(run, tmp_path):
    # Synthetic listing with its title and price deliberately swapped.
    export = arrow(
        cli.LEGACY_LISTINGS, [dict(vin="V1", title="30000", price="2025 Kia LX")]
    )
    pq.write_table(export, f"{odd_market.write(tmp_path, {})}/legacy_listings.parquet")
    assert "|   true|    1|" in run("import-legacy --store {tmp}/store --data {tmp}")
    assert "|2025 Kia LX|30000|" in run("show cleaned_listings --store {tmp}/store")


COMMANDS_TESTED_END_TO_END = {
    "stream",
    "show",
    "query",
    "unused-folders",
    "import-legacy",
}


@pytest.mark.parametrize(
    "name", sorted(cli.COMMANDS.keys() - COMMANDS_TESTED_END_TO_END)
)
def test_command_arguments_match_job_signature(
    spark, small_dir, tmp_path, run, monkeypatch, name
):
    with attach_store(spark, str(tmp_path), small_dir).commit() as txn:
        txn.create(cli.LISTING_RECORDS)
    jobs = MagicMock()
    for (
        module
    ) in "agents daily ingest legacy_import link_audit market_store publish".split():
        mock_module = create_autospec(getattr(cli, module))
        mock_module.BASE_TABLES = cli.tables.LISTINGS, cli.tables.PRICE_HISTORY
        jobs.attach_mock(mock_module, module)
        monkeypatch.setattr(cli, module, mock_module)
    values = {"--day": "2025-06-08", "--data": "{data}"}
    required = [
        option
        for option in cli.COMMANDS[name][1]
        if cli.OPTIONS[option].get("required")
    ]
    run(
        " ".join(
            [name, *(f"{option} {values.get(option, '{tmp}')}" for option in required)]
        )
    )
    assert jobs.mock_calls
