"""DuckDB SQL reference queries for the jobs in ``monitoring``."""

from adsift.plans.shared_sql import (
    CURRENT_PAGES,
    FETCHES,
    QUERY_PAIRS,
    without_parameter,
)

FETCH_STATUS_ROLLUP = """
SELECT CASE grouping(host, fetch_date) WHEN 0 THEN 'host_day' WHEN 1 THEN 'host' ELSE 'all' END AS grain,
    host, fetch_date, count(*) AS fetches,
    count(*) FILTER (status BETWEEN 200 AND 299) AS successes,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirects,
    fetches - successes - redirects AS failures,
    CAST(coalesce(sum(strlen(html)), 0) AS bigint) AS html_bytes, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT *, CAST(make_timestamp(epoch_us(fetched_at)) AS date) AS fetch_date FROM page_fetches)
GROUP BY ROLLUP (host, fetch_date)
"""

IGNORABLE_URL_PARAMETERS = f"""
WITH used AS (SELECT url_key, html FROM {CURRENT_PAGES} WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL),
named AS (SELECT DISTINCT *, split_part(unnest({QUERY_PAIRS}), '=', 1) AS parameter_name FROM used),
variants AS (SELECT parameter_name, html, {without_parameter("parameter_name")} AS twin_key FROM named)
SELECT parameter_name, count(*) AS url_count, count(twin.html) AS with_twin,
    count(*) FILTER (twin.html = variants.html) AS same_body, same_body / nullif(with_twin, 0) AS same_share
FROM variants LEFT JOIN used twin ON twin.url_key = twin_key
GROUP BY parameter_name
"""

PEAK_CONCURRENCY = """
WITH downloads AS (
    SELECT DISTINCT fetch_id, unnest([host, NULL]) AS host, fetched_at, elapsed_ms
    FROM page_fetches WHERE elapsed_ms > 0
), moments AS (
    SELECT host, fetched_at AS moment, 1 AS change FROM downloads
    UNION ALL
    SELECT host, fetched_at + to_milliseconds(elapsed_ms), -1 FROM downloads
), levels AS (
    SELECT host, moment, CAST(sum(change) OVER (PARTITION BY host ORDER BY moment) AS bigint) AS in_flight
    FROM moments
)
SELECT host, max(in_flight) AS peak, first(moment ORDER BY in_flight DESC, moment) AS peak_at,
    peak > CASE WHEN host IS NULL THEN 2048 ELSE 8 END AS over_cap
FROM levels GROUP BY host
"""

RECRAWL_PRIORITIES = f"""
WITH compared AS (
    SELECT url_key, epoch_us(fetched_at) AS instant, (SELECT epoch_us(max(fetched_at)) FROM page_fetches) AS log_end,
        html != lag(html) OVER (PARTITION BY url_key ORDER BY fetched_at, fetch_id) AS changed
    FROM {FETCHES} WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
)
SELECT url_key, (max(log_end) - max(instant)) / 86400e6 AS age_days,
    ln((count(changed) + 0.5) / (count(*) FILTER (NOT changed) + 0.5)) * count(changed)
        / ((max(instant) - min(instant)) / 86400e6) AS changes_per_day,
    1 - exp(-changes_per_day * age_days) AS stale_probability
FROM compared GROUP BY url_key HAVING max(instant) > min(instant)
"""
