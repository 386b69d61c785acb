"""DuckDB SQL reference queries for the expected output of the streaming jobs once all input is processed."""

from adsift.plans.shared_sql import FETCHES, MENTIONS, REQUESTS

STREAM_FETCH_HEALTH = """
SELECT host, fetched_at - to_microseconds(epoch_us(fetched_at) % 3600000000) AS window_start,
    count(*) AS fetches, count(*) FILTER (status >= 400) AS errors, count(*) FILTER (status = 429) AS throttled,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM page_fetches WHERE stored_at <= fetched_at + INTERVAL 1 HOUR)
GROUP BY host, window_start
"""

STREAM_CRAWL_SESSIONS = """
WITH paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM (SELECT DISTINCT fetch_id, host, status, fetched_at FROM page_fetches)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY fetched_at) AS session_no FROM paused
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    count(*) FILTER (status BETWEEN 200 AND 299) AS successes
FROM numbered GROUP BY host, session_no
"""

STREAM_REQUEST_FETCH_MATCH = f"""
SELECT request_id, fetch_id, status, (epoch_us(fetched_at) - epoch_us(queued_at)) // 1000 AS wait_ms
FROM {REQUESTS} r
LEFT JOIN {FETCHES} f ON r.url_key = f.url_key AND fetched_at BETWEEN queued_at AND queued_at + INTERVAL 1 HOUR
WHERE r.url_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, fetch_id) = 1
"""

STREAM_PHONE_REGISTRY = f"""
SELECT phone_key,
    min(scraped_at) AS first_seen_at, first(link ORDER BY scraped_at, record_id) AS first_link,
    max(scraped_at) AS last_seen_at, last(link ORDER BY scraped_at, record_id) AS last_link,
    last(name ORDER BY scraped_at, record_id) FILTER (name IS NOT NULL) AS latest_name
FROM {MENTIONS} GROUP BY phone_key
"""
