"""DuckDB reference SQL for the ``crawl`` queries that do not require HTML parsing."""

from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.queries.extraction_sql import KNOWN_ADS
from lotwatch.queries.inputs_sql import strip_sql


def _url_encode_sql(expr: str) -> str:
    return f"replace(url_encode({expr}), '%20', '+')"


SEARCH_FRONTIER = f"""
    WITH paged AS (SELECT *, unnest(generate_series(1, pages))::INT AS page FROM targets),
    scoped AS (SELECT *, unnest(['local', 'national']) AS search_scope FROM paged)
    SELECT DISTINCT concat(
            '{SITE_ROOT}/search/?makes%5B%5D=', {_url_encode_sql("make")},
            '&models%5B%5D=', {_url_encode_sql("model")}, '&stock_type=new&zip=', {_url_encode_sql("zip")},
            '&page=', page, '&page_size=', page_size,
            '&maximum_distance=', if(search_scope = 'local', radius::VARCHAR, 'all')
        ) AS url, make, model, zip, page, search_scope
    FROM scoped"""

DETAIL_FETCH_PLAN = f"""
    WITH due AS (
        SELECT obs_date, vin, url
        FROM listings JOIN (SELECT DISTINCT obs_date FROM cards) ON last_seen < obs_date
        WHERE status = 'active'
    ), shown AS (SELECT obs_date, vin FROM cards JOIN ({KNOWN_ADS}) USING (listing_id))
    SELECT obs_date, url, min(reason) AS reason FROM (
        SELECT obs_date, '{SITE_ROOT}' || href AS url, 'new' AS reason
        FROM cards ANTI JOIN listings USING (listing_id)
        UNION ALL
        SELECT obs_date, url, 'verify' FROM due ANTI JOIN shown USING (obs_date, vin)
    ) WHERE url IS NOT NULL GROUP BY ALL"""

_SUCCEEDED = f"coalesce(status_code = 200 AND {strip_sql('html')} <> '', false)"
_ATTEMPTS = f"""
    SELECT * EXCLUDE (html), strlen(html) AS html_bytes,
        {_SUCCEEDED} OR (method = 'selenium' AND html IS NOT NULL) AS good
    FROM fetch_log"""
_AGENT_ATTEMPTS = f"""
    SELECT * FROM (
        SELECT {strip_sql("agent")} AS agent, {_SUCCEEDED} AS succeeded, obs_date, seq
        FROM fetch_log WHERE method <> 'selenium'
    ) WHERE agent <> ''"""

ACCEPTED_PAGES = f"""
    SELECT DISTINCT ON (url, obs_date) url, obs_date, seq, method, agent, html_bytes
    FROM ({_ATTEMPTS}) WHERE good ORDER BY url, obs_date, seq"""

FETCH_TOTALS = """
    SELECT obs_date, count(status_code) AS requests_made,
        coalesce(sum(strlen(html)) FILTER (status_code IS NOT NULL), 0)::BIGINT AS bytes_downloaded,
        count(*) - count(status_code) AS transport_errors
    FROM fetch_log GROUP BY obs_date"""

FETCH_RETRY_PROFILE = f"""
    WITH counted AS (
        SELECT * FROM ({_ATTEMPTS})
        QUALIFY (seq > min(seq) FILTER (good) OVER (PARTITION BY url, obs_date)) IS NOT TRUE
    ), fetches AS (
        SELECT obs_date, coalesce(max(method) FILTER (good), 'failed') AS ended_by,
            count(*) AS tries, coalesce(sum(html_bytes) FILTER (NOT good), 0) AS wasted
        FROM counted GROUP BY url, obs_date
    )
    SELECT obs_date, ended_by, tries, count(*) AS fetches, sum(wasted)::BIGINT AS wasted_bytes
    FROM fetches GROUP BY ALL"""

AGENT_LATEST_OUTCOME = f"""
    SELECT DISTINCT ON (agent) *, count(*) OVER (PARTITION BY agent) AS attempts
    FROM ({_AGENT_ATTEMPTS}) ORDER BY agent, obs_date DESC, seq DESC"""

AGENTS_NEVER_FAILED = f"""
    WITH attempts AS ({_AGENT_ATTEMPTS})
    SELECT agent, count(*) AS successes, max(obs_date) AS last_used FROM attempts
    WHERE agent NOT IN (SELECT agent FROM attempts WHERE NOT succeeded) GROUP BY agent"""

# Replay each FIFO queue event by event, counting total starts and starts matched to a completion.
_JOB_EVENT_PAIRS = """
    WITH RECURSIVE events AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY run_id, job_type, kind ORDER BY ts, seq) AS n,
            count(*) FILTER (kind = 'start') OVER (PARTITION BY run_id, job_type ORDER BY ts, seq)
                AS started
        FROM job_events
    ), replay(run_id, job_type, n, served, took, seq, ts) AS (
        SELECT DISTINCT run_id, job_type, 0::BIGINT, 0::BIGINT, false, NULL::BIGINT,
            NULL::TIMESTAMPTZ
        FROM events
        UNION ALL
        SELECT e.run_id, e.job_type, e.n, least(served + 1, started), started > served, e.seq, e.ts
        FROM replay JOIN events e USING (run_id, job_type)
        WHERE e.kind = 'complete' AND e.n = replay.n + 1
    )
    SELECT replay.seq AS complete_seq, e.seq AS start_seq, run_id, job_type,
        epoch_us(replay.ts) - epoch_us(e.ts) AS micros
    FROM replay JOIN events e USING (run_id, job_type)
    WHERE took AND e.kind = 'start' AND e.n = served"""

JOB_DURATIONS = (
    f"SELECT * EXCLUDE (micros), micros / 1e6 AS seconds FROM ({_JOB_EVENT_PAIRS})"
)

JOB_PROGRESS = f"""
    WITH counts AS (
        SELECT run_id, job_type, count(*) FILTER (kind = 'start') AS created,
            count(*) FILTER (kind = 'complete') AS completed
        FROM job_events GROUP BY ALL
    ), times AS (
        SELECT run_id, job_type, sum(micros) AS micros FROM ({_JOB_EVENT_PAIRS}) GROUP BY ALL
    ), progress AS (
        SELECT counts.*, coalesce(micros / 1e6 / completed, 0) AS avg_time,
            (created - completed) * avg_time AS eta,
            (created - completed) * micros // (completed * 1000000) AS whole
        FROM counts LEFT JOIN times USING (run_id, job_type)
    )
    SELECT * EXCLUDE (whole),
        if(eta > 0, concat(whole // 60, 'm ', whole % 60, 's'), '--') AS eta_label
    FROM progress"""
