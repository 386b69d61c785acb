"""DuckDB SQL reference queries for the jobs in ``frontier``."""

from adsift.plans.shared_sql import (
    CURRENT_PAGES,
    FETCHES,
    REQUESTS,
    ROBOTS_RULES,
    winning_robots_rules,
    is_onsite,
    with_resolved_url,
    with_url_key,
)

_MOVED_PAGES = f"""(
    SELECT url_key AS source_key, url, location
    FROM {CURRENT_PAGES} WHERE status IN (301, 302, 303, 307, 308) AND location != ''
)"""

# Maps each redirect's source_key to the url_key of its target.
_REDIRECTS = with_url_key(
    with_resolved_url(_MOVED_PAGES, "url", "location", "target"), "target"
)

SEED_URLS = f"""
SELECT spider, url_key, min(url) AS url, count(*) AS copies
FROM {with_url_key("start_urls")} WHERE url_key IS NOT NULL GROUP BY spider, url_key
"""

PAGE_SCAN = f"""
SELECT url_key, fetch_id, url, status, location, fetched_at, strlen(html) AS html_bytes FROM {CURRENT_PAGES}
"""

FILTER_HTTP_SUCCESS = "SELECT DISTINCT fetch_id, url, status FROM page_fetches WHERE status BETWEEN 200 AND 299"

RESOLVE_URL = f"""
WITH based AS {with_resolved_url("link_records", "page_url", "base_href", "base")}
SELECT DISTINCT link_id, url FROM {with_resolved_url("based", "coalesce(base, page_url)", "href", "url")}
"""

CANONICAL_URL = f"SELECT request_id, url_key FROM {REQUESTS}"

DEDUP_URLS = f"""
SELECT page_role, url_key, min(url) AS url, count(*) AS requests, count(DISTINCT url) AS spellings,
    min(queued_at) AS first_queued_at
FROM {REQUESTS} WHERE url_key IS NOT NULL GROUP BY page_role, url_key
"""

FILTER_ALLOWED_DOMAINS = f"""
SELECT *
FROM (SELECT request_id, url, split_part(split_part(split_part(url_key, '/', 3), '@', -1), ':', 1) AS host
      FROM {REQUESTS})
WHERE EXISTS (FROM allowed_domains WHERE domain_name != '' AND ends_with('.' || host, '.' || lower(domain_name)))
"""

PARSE_ROBOTS = f"SELECT * FROM {ROBOTS_RULES}"

FILTER_ROBOTS = f"""
WITH requests AS {REQUESTS}
SELECT request_id, url_key FROM requests LEFT JOIN {winning_robots_rules("requests")} USING (url_key)
WHERE url_key IS NOT NULL AND coalesce(allow, true)
"""

ROBOTS_RULE_HITS = f"""
WITH requests AS {REQUESTS}, hits AS (FROM requests JOIN {winning_robots_rules("requests")} USING (url_key))
SELECT origin, pattern, allow, count(url_key) AS requests, count(DISTINCT url_key) AS urls, min(url_key) AS example_key
FROM {ROBOTS_RULES} LEFT JOIN hits USING (origin, pattern, allow) GROUP BY origin, pattern, allow
"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE redirects AS MATERIALIZED {_REDIRECTS}, walks(start_key, hops, reached) AS (
    SELECT source_key, 1, url_key FROM redirects
    UNION ALL SELECT start_key, hops + 1, url_key FROM walks JOIN redirects ON source_key = reached WHERE hops <= 20
), ends AS (
    SELECT start_key, nullif(hops, 21) AS hops, CASE WHEN walks.hops <= 20 THEN reached END AS final_key
    FROM walks QUALIFY walks.hops = max(walks.hops) OVER (PARTITION BY start_key)
)
SELECT start_key AS url_key,
    CASE WHEN hops IS NULL THEN 'too_many_redirects' WHEN final_key IS NULL THEN 'invalid'
         WHEN status IS NULL THEN 'missing' ELSE 'landed' END AS outcome,
    hops, final_key, status AS final_status
FROM ends LEFT JOIN {CURRENT_PAGES} page ON page.url_key = final_key
"""

FOLLOW_LINKS = f"""
WITH RECURSIVE redirects AS MATERIALIZED {_REDIRECTS}, walks(request_id, hops, url_key) AS (
    SELECT request_id, 0, url_key FROM {REQUESTS}
    UNION ALL SELECT request_id, hops + 1, redirects.url_key
    FROM walks JOIN redirects ON source_key = walks.url_key WHERE hops <= 20
), judged AS (
    SELECT request_id, hops, url_key, fetch_id,
        CASE WHEN hops > 20 THEN 'too_many_redirects' WHEN url_key IS NULL THEN 'invalid'
             WHEN NOT {is_onsite("walks.url_key")} THEN 'offsite' WHEN NOT allow THEN 'robots'
             WHEN status IS NULL THEN 'missing' WHEN status BETWEEN 200 AND 299 THEN 'ok'
             WHEN url_key NOT IN (SELECT source_key FROM redirects) THEN 'http_error' END AS outcome
    FROM walks LEFT JOIN {winning_robots_rules("walks")} USING (url_key) LEFT JOIN {CURRENT_PAGES} USING (url_key)
)
SELECT request_id, outcome, CASE WHEN outcome IN ('ok', 'http_error') THEN url_key END AS final_key,
    CASE WHEN outcome IN ('ok', 'http_error') THEN fetch_id END AS fetch_id
FROM judged WHERE outcome IS NOT NULL QUALIFY hops = min(hops) OVER (PARTITION BY request_id)
"""

RETRY_CANDIDATES = f"""
WITH fetches AS (
    SELECT *, bool_and(status IN (408, 429, 500, 502, 503, 504, 522, 524))
        OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) AS in_last_run
    FROM {FETCHES}
)
SELECT url_key, last(status ORDER BY fetched_at, fetch_id) AS last_status,
    count(*) FILTER (in_last_run) AS failures, min(fetched_at) FILTER (in_last_run) AS failing_since,
    failures >= 3 AS exhausted, max(fetched_at) FILTER (status BETWEEN 200 AND 299) AS last_success_at
FROM fetches GROUP BY url_key HAVING bool_or(in_last_run)
"""
