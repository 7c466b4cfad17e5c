"""Derive accepted pages, traffic metrics and user agent statistics from the fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import has_content, strip
from lotwatch.operators.frontier import NATIONAL_URL_SUFFIX, build_search_url_prefix
from lotwatch.operators.pages import (
    FETCH,
    flatten_parsed_cards,
    keep_first_fetches,
    parse_result_pages,
)
from lotwatch.scaling.bloom import sparse_join
from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import checkpoint

# The method logged for the browser fallback, used after all plain HTTP requests have failed.
BROWSER_METHOD = "selenium"


def _is_successful() -> Column:
    return F.coalesce(F.expr("status_code = 200") & has_content("html"), F.lit(False))


def _is_usable() -> Column:
    """Match successful attempts and any non-null HTML from the browser, the last fallback."""
    return (
        F.expr(f"method = '{BROWSER_METHOD}' AND html IS NOT NULL") | _is_successful()
    )


def accepted_pages(fetch_log: DataFrame) -> DataFrame:
    """Return the first usable attempt per URL and day, including its HTML.

    Duplicates are rare, so they are identified on a narrow projection and removed with an anti
    join. HTML is shuffled only if there are too many duplicates to broadcast, and then only for
    the duplicates and a few Bloom filter false positives.
    """
    usable = fetch_log.filter(_is_usable()).drop("status_code")
    attempts = checkpoint(usable.select(*FETCH, "seq"))
    first_attempts = attempts.groupBy(FETCH).agg(F.min("seq").alias("seq"))
    duplicates = attempts.select("seq").join(first_attempts, "seq", "left_anti")
    return sparse_join(usable, duplicates, F.col("seq"), "left_anti")


def extract_fetched_cards(fetch_log: DataFrame, site_root: str) -> DataFrame:
    """Extract cards from the accepted search pages, as ``extract_card_attributes`` does.

    Usable attempts are parsed before deduplication to avoid shuffling HTML. Few URLs succeed
    twice a day, so the extra parsing is cheap.
    """
    pages = filter_usable_search_pages(fetch_log, site_root)
    return flatten_parsed_cards(
        keep_first_fetches(parse_result_pages(pages)), site_root
    )


def filter_usable_search_pages(fetch_log: DataFrame, site_root: str) -> DataFrame:
    """Return usable search page attempts in the schema of the result pages table."""
    url = F.col("url")
    pages = fetch_log.filter(
        url.startswith(build_search_url_prefix(site_root)) & _is_usable()
    )
    scope = F.when(url.endswith(NATIONAL_URL_SUFFIX), "national").otherwise("local")
    return pages.select("seq", *FETCH, scope.alias("search_scope"), "html")


def filter_usable_detail_pages(fetch_log: DataFrame, site_root: str) -> DataFrame:
    """Return usable attempts for all non-search pages."""
    return fetch_log.filter(
        ~F.col("url").startswith(build_search_url_prefix(site_root)) & _is_usable()
    )


def compute_fetch_totals(fetch_log: DataFrame) -> DataFrame:
    """Compute daily totals of responses (any status), bytes downloaded and transport errors."""
    has_response = "status_code IS NOT NULL"
    return fetch_log.groupBy("obs_date").agg(
        F.expr(f"count_if({has_response}) AS requests_made"),
        F.expr(
            f"coalesce(sum(if({has_response}, octet_length(html), 0)), 0) AS bytes_downloaded"
        ),
        F.expr(f"count_if(NOT {has_response}) AS transport_errors"),
    )


def profile_fetch_retries(fetch_log: DataFrame) -> DataFrame:
    """Aggregate fetch counts and wasted bytes by day, final method and number of attempts."""
    body_size = F.expr("coalesce(octet_length(html), 0) AS bytes")
    attempts = checkpoint(
        fetch_log.select(
            *FETCH, "seq", "method", body_size, _is_usable().alias("usable")
        )
    )
    accepted_attempts = (
        attempts.filter("usable")
        .groupBy(FETCH)
        .agg(F.expr("min(struct(seq, method)) AS accepted"))
    )
    fetches = (
        salted_join(attempts, accepted_attempts, FETCH, "left", ["seq"])
        .filter("accepted IS NULL OR seq <= accepted.seq")
        .groupBy(*FETCH, F.expr("coalesce(accepted.method, 'failed') AS ended_by"))
        .agg(F.expr("count(*) AS tries"), F.expr("sum(if(usable, 0, bytes)) AS wasted"))
    )
    return fetches.groupBy("obs_date", "ended_by", "tries").agg(
        F.expr("count(*) AS fetches"), F.expr("sum(wasted) AS wasted_bytes")
    )


def get_agent_attempts(fetch_log: DataFrame) -> DataFrame:
    """Return non-browser requests that have a user agent, with the trimmed agent and outcome."""
    requests = fetch_log.filter(f"method <> '{BROWSER_METHOD}'").select(
        strip("agent").alias("agent"),
        "obs_date",
        "seq",
        _is_successful().alias("succeeded"),
    )
    return requests.filter("agent <> ''")


def get_latest_agent_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Return each user agent's latest attempt by crawl day and its total attempt count.

    Also supports streaming input, keeping one state row per agent.
    """
    per_agent = (
        get_agent_attempts(fetch_log)
        .groupBy("agent")
        .agg(
            F.expr("max(struct(obs_date, seq, succeeded)) AS latest"),
            F.expr("count(*) AS attempts"),
        )
    )
    return per_agent.select(
        "agent", "latest.succeeded", "latest.obs_date", "latest.seq", "attempts"
    )


def find_agents_without_failures(fetch_log: DataFrame) -> DataFrame:
    """Return user agents with no failed attempts, with their success count and last used date."""
    per_agent = (
        get_agent_attempts(fetch_log)
        .groupBy("agent")
        .agg(
            F.expr("bool_and(succeeded) AS spotless"),
            F.expr("count(*) AS successes"),
            F.expr("max(obs_date) AS last_used"),
        )
    )
    return per_agent.filter("spotless").drop("spotless")
