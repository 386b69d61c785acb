"""DuckDB SQL reference queries for the jobs in ``coverage``."""

from adsift.plans.shared_sql import CURRENT_PAGES, QUERY_PAIRS, without_parameter

SEARCH_PAGE_GAPS = f"""
WITH searches AS (
    SELECT {without_parameter("'page'")} AS search_key,
        list_filter({QUERY_PAIRS}, lambda pair: starts_with(pair, 'page=')) AS page_pairs
    FROM {CURRENT_PAGES} WHERE status BETWEEN 200 AND 299
), numbered AS (
    SELECT search_key, try_cast(page_pairs[1][6:] AS int) AS page_no FROM searches
    WHERE len(page_pairs) = 1 AND regexp_full_match(page_pairs[1], 'page=[0-9]{{1,9}}')
)
SELECT search_key, lag(page_no, 1, 0) OVER (PARTITION BY search_key ORDER BY page_no) + 1 AS first_missing,
    page_no - 1 AS last_missing
FROM numbered
QUALIFY first_missing <= last_missing
"""
