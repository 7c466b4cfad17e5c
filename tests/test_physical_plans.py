"""Check physical plans for performance problems that would not show up on small tables."""

import re
from collections import Counter

import pytest

from lotwatch.operators import dealers, history, pages
from lotwatch.queries import crawl, extraction, live, market, prices, shopping, upkeep
from lotwatch.scaling.ordering import add_row_numbers
from lotwatch.scaling.sizes import build_hot_key_condition
from lotwatch.sources.store import Store
from lotwatch.sources.tables import (
    CLEANED_LISTINGS,
    DETAIL_PAGES,
    OBSERVATIONS,
    PRICE_HISTORY,
)
from tests.compare import assert_rows
from tests.conftest import AT_SCALE_SETTINGS, configured
from tests.rows import make_df, june, load


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffle_inputs(plan_text):
    return re.findall(r"^\(\d+\) Exchange\n(Input .*)\n", plan_text, re.MULTILINE)


def test_market_summary_shuffles_only_partial_aggregates(spark, sample_dir, plan):
    plan_text = plan(market.market_summary(spark, sample_dir))
    assert len(find_shuffle_inputs(plan_text)) == 1 and "partial_avg" in plan_text
    assert "image_url" not in plan_text and "Python" not in plan_text


def test_label_filter_does_not_duplicate_title_rules(spark, sample_dir, plan):
    assert plan(market.filter_market(spark, sample_dir)).count("volkswagen") == 1


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan):
    assert "EqualTo(search_scope,local)" in plan(
        market.filter_market(spark, sample_dir)
    )
    assert "EqualTo(first_seen,2025-06-07)" in plan(
        market.added_today(spark, sample_dir)
    )
    verifications_df = extraction.verification_outcomes(spark, sample_dir)
    assert "EqualTo(obs_date,2025-06-08)" in plan(verifications_df)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        shopping.landed_cost_ranking(spark, sample_dir)
    )


@pytest.fixture
def executed_plans(spark, plan, monkeypatch):
    """Capture the plan of every DataFrame that a job checkpoints or writes."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def with_plan_capture(action):
        return lambda df: plans.append(plan(df)) or action(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_plan_capture(write)))
    return plans


@pytest.mark.parametrize(
    "job, settings",
    [
        (crawl.accepted_pages, {}),
        (extraction.assemble_new_listings, AT_SCALE_SETTINGS),
        (extraction.ingest_fetch_log, AT_SCALE_SETTINGS),
        (upkeep.daily_run, AT_SCALE_SETTINGS),
    ],
)
def test_html_column_is_not_shuffled(
    spark, small_dir, plan, executed_plans, job, settings
):
    with configured(spark, settings):
        plan_text = plan(job(spark, small_dir)) + "".join(executed_plans)
    assert "html#" in plan_text and not any(
        "html#" in columns for columns in find_shuffle_inputs(plan_text)
    )


@pytest.mark.parametrize(
    "settings", [{}, AT_SCALE_SETTINGS], ids=["broadcast", "Bloom filter"]
)
@pytest.mark.parametrize(
    "job", [extraction.verification_outcomes, extraction.ingest_pages]
)
def test_unneeded_pages_are_not_parsed(spark, small_dir, monkeypatch, job, settings):
    parse, input_dfs = pages.detail_specs, []
    monkeypatch.setattr(
        pages, "detail_specs", lambda df: parse(input_dfs.append(df) or df)
    )
    with configured(spark, settings):
        job(spark, small_dir)
    (parsed_dates,) = (df.select("obs_date").collect() for df in input_dfs)
    available_count = sum(
        (page["obs_date"],) in parsed_dates for page in load(small_dir, DETAIL_PAGES)
    )
    assert 0 < len(parsed_dates) < 0.75 * available_count


def test_combined_feed_batch_scans_history_and_batch_listings_once(
    spark, at_scale, small_dir, executed_plans
):
    live.stream_market_store(spark, small_dir)
    scans = re.findall(r"^Location: .*", "".join(executed_plans), re.MULTILINE)
    assert sum("price_history.parquet" in scan for scan in scans) == 1
    assert sum("/listings/segment=" in scan for scan in scans) == 1


def test_upsert_batch_avoids_caching_and_sorting_wide_rows(
    spark, small_dir, executed_plans
):
    live.stream_upsert(spark, small_dir)
    assert "InMemoryRelation" not in "".join(executed_plans)
    (merge_plan,) = (
        text for text in executed_plans if "partial_min(struct(obs_date" in text
    )
    first_sort_input = re.search(
        r"^\(\d+\) Sort\n(Input .*)\n", merge_plan, re.MULTILINE
    )[1]
    assert "details#" in first_sort_input and "title#" not in first_sort_input


def test_dealer_scorecard_shuffles_history_once(spark, sample_dir, plan):
    plan_text = plan(shopping.dealer_scorecard(spark, sample_dir))
    assert sum("date#" in columns for columns in find_shuffle_inputs(plan_text)) == 1


def test_counts_listings_with_price_cuts_without_broadcast(spark, at_scale, plan):
    listings = [
        ("twice", "a"),
        ("twice", "a"),
        ("overruled", "a"),
        (None, "b"),
        ("unlogged", "b"),
    ]
    prices_by_vin = {
        "twice": (90, 80, 70),
        "overruled": (90, None, 80),
        None: (90, 80),
        "gone": (2, 1),
    }
    history_rows = [
        dict(id=day, vin=vin, date=june(day), price=price)
        for vin, daily_prices in prices_by_vin.items()
        for day, price in enumerate(daily_prices, 1)
    ]
    same_day_duplicate = dict(id=9, vin="overruled", date=june(2), price=10)
    scorecard_df = dealers.build_dealer_scorecard(
        make_df(
            spark,
            CLEANED_LISTINGS,
            *(dict(vin=vin, dealer=dealer) for vin, dealer in listings),
        ),
        make_df(spark, PRICE_HISTORY, *history_rows, same_day_duplicate),
    )
    assert "SortMergeJoin ExistenceJoin" in plan(scorecard_df)
    assert_rows(
        scorecard_df.select("dealer", "vehicles", "vehicles_cut"),
        [("a", 3, 2), ("b", 2, 0)],
    )


def test_only_hot_vins_are_preaggregated_before_shuffle_by_vin(spark, at_scale, plan):
    exprs = (
        "if(id < 300, 'hot', string(id)) AS vin",
        "DATE '2025-06-01' AS date",
        "id AS price",
    )
    df = spark.range(400).selectExpr("id", *exprs)
    hot_df = df.filter(build_hot_key_condition(df, "vin"))
    assert hot_df.filter("vin = 'hot'").count() == 300 and hot_df.count() < 310
    assert (
        len(
            find_shuffle_inputs(plan(history.deduplicate_daily_prices(df, by_vin=True)))
        )
        == 2
    )
    single_task_df = df.filter("id >= 395")
    assert (
        len(
            find_shuffle_inputs(
                plan(history.deduplicate_daily_prices(single_task_df, by_vin=True))
            )
        )
        == 1
    )


@pytest.mark.parametrize("copies", [0, 1, 20], ids=["empty", "even", "hot"])
def test_deduplication_by_vin_matches_default_with_nulls_and_duplicates(
    spark, at_scale, copies
):
    price_by_id = {None: 5, 3: 70, 2: None, 1: 90}
    rows = [
        dict(id=row_id, vin=vin, date=day, price=price_by_id[row_id])
        for vin, day, row_ids in [
            ("a", june(1), (3, 1, 1, None)),
            ("b", None, (3, 2)),
            ("", june(2), (None,)),
            (None, june(1), (3, 1)),
        ]
        for row_id in row_ids
    ]
    df = make_df(spark, PRICE_HISTORY, *rows * copies)
    by_vin_df = history.deduplicate_daily_prices(df, by_vin=True)
    default_df = history.deduplicate_daily_prices(df)
    assert by_vin_df.dtypes == default_df.dtypes
    assert Counter(by_vin_df.collect()) == Counter(default_df.collect())


def test_add_row_numbers_shuffles_rows_once(spark, plan):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id", "string(id) AS payload")
    plan_text = plan(add_row_numbers(df, ["key"], ["id"], "place"))
    assert sum("payload" in columns for columns in find_shuffle_inputs(plan_text)) == 1
    assert "from_json" not in plan_text


def test_deal_alerts_scan_listings_once(spark, sample_dir, plan):
    assert plan(market.deal_alerts(spark, sample_dir)).count("listings.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        market.removal_ratios,
        prices.daily_inventory,
        prices.price_trend_forecast,
        crawl.crawl_coverage,
        crawl.detail_fetch_plan,
        upkeep.listing_change_feed,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, at_scale, sample_dir, plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan(query(spark, sample_dir))
    )


def test_get_unlogged_prices_prunes_other_date_partitions(spark, tmp_path):
    rows = (dict(id=day, vin="a", date=june(day), price=1) for day in (1, 2))
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.replace(PRICE_HISTORY, make_df(spark, PRICE_HISTORY, *rows))
    (other_day_file,) = tmp_path.glob(f"price_history/*/date={june(1)}/part-*")
    other_day_file.write_text("deliberately corrupted for the test")
    observations = (dict(seq=9, vin=vin, obs_date=june(2), price=2) for vin in "ab")
    unlogged_df = history.get_unlogged_prices(
        txn.read(PRICE_HISTORY), make_df(spark, OBSERVATIONS, *observations)
    )
    assert_rows(unlogged_df, [(9, "b", june(2), 2)])
