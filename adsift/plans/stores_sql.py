"""DuckDB reference queries for the jobs in ``stores``."""

from adsift.plans.shared_sql import (
    CURRENT_PAGES,
    FETCHES,
    IS_ROBOTS_FILE,
    MENTIONS,
    RECORDS,
    host_of,
    phone_keys,
)

COMPACT_PAGE_STORE = f"""
WITH compared AS (
    SELECT *, [status::VARCHAR, location, html] IS DISTINCT FROM lag([status::VARCHAR, location, html]) OVER history
        AS is_new
    FROM {FETCHES}
    WINDOW history AS (PARTITION BY url_key ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY url_key ORDER BY fetched_at, fetch_id) AS version_no
    FROM compared
)
SELECT fetch_id, url_key, {host_of("url_key")} AS url_host, status,
    sha256(html) AS html_sha256, min(fetched_at) OVER run AS first_fetched_at, fetched_at, count(*) OVER run AS fetches
FROM numbered
WINDOW run AS (PARTITION BY url_key, version_no)
QUALIFY row_number() OVER (PARTITION BY url_key, version_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

RESTORE_FETCH_LOG = f"""
SELECT fetch_id, host, url, html, status, location, elapsed_ms, fetched_at, stored_at FROM {FETCHES}
"""

UPDATE_URL_INDEX = f"""
SELECT url_key, fetched_at, fetch_id, status, url, location, CASE WHEN {IS_ROBOTS_FILE} THEN html END AS robots_text
FROM {CURRENT_PAGES}
"""

PAGE_STORE_MERGE = f"""
SELECT url_key,
    last(f.fetch_id ORDER BY fetched_at, f.fetch_id) AS fetch_id,
    last(f.status ORDER BY fetched_at, f.fetch_id) AS status,
    last(f.fetch_id ORDER BY fetched_at, f.fetch_id) FILTER (is_good) AS good_fetch_id,
    last(strlen(html) ORDER BY fetched_at, f.fetch_id) FILTER (is_good) AS good_html_bytes,
    min(fetched_at) AS first_fetched_at
FROM (SELECT *, status BETWEEN 200 AND 299 AND html IS NOT NULL AS is_good FROM {FETCHES}) f
GROUP BY url_key
"""

AD_RECORDS_UPSERT = f"""
SELECT link, record_id, name, category, number,
    min(run_date) OVER ad AS first_run_date, max(run_date) OVER ad AS last_run_date,
    max(run_date) OVER ad = max(run_date) OVER () AS active
FROM {RECORDS}
WINDOW ad AS (PARTITION BY link)
QUALIFY is_newest
"""

ERASE_OPT_OUTS = f"""
SELECT DISTINCT record_id, run_date, link, name, category, number
FROM ad_records
WHERE link NOT IN (
    SELECT link FROM {MENTIONS} WHERE phone_key IN (SELECT unnest({phone_keys("phone")}) FROM opt_outs)
)
"""
