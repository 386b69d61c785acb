"""DuckDB SQL reference queries for the jobs in ``crawls`` that do not require HTML parsing."""

from adsift.plans.shared_sql import (
    CURRENT_PAGES,
    host_of,
    is_onsite,
    origin_of,
    with_url_key,
)

_ESCAPED_WORD = "&(#0*(4[89]|[5-9][0-9]|1[0-2][0-9])([^0-9]|$)|#[xX]0*[3-7][[:xdigit:]]([^[:xdigit:]]|$)|lowbar|UnderBar|fjlig)"

CRAWL_WORKLOAD = f"""
WITH exempt AS (
    SELECT unnest([url_key, {origin_of("url_key")} || '/robots.txt']) AS url_key
    FROM {with_url_key("start_urls")} WHERE spider = 'main' AND url_key IS NOT NULL
), fetches AS (
    SELECT {host_of("url_key")} AS url_host, coalesce(strlen(html), 0) AS size,
        fetch_id IN (SELECT fetch_id FROM {CURRENT_PAGES})
            AND ({is_onsite("url_key")} OR url_key IN (FROM exempt)) AS in_scope,
        CASE WHEN status BETWEEN 200 AND 299 THEN html END AS body
    FROM {with_url_key("page_fetches")} WHERE url_key IS NOT NULL
), tested AS (
    SELECT *, in_scope AND regexp_matches(body, 'title_synopsis_adv|pageoff|{_ESCAPED_WORD}') AS for_links,
        for_links OR in_scope AND regexp_matches(body, 'name_adder|telephone') AS for_ads
    FROM fetches
)
SELECT url_host, count(*) AS fetches, sum(size)::BIGINT AS html_bytes, count(*) FILTER (in_scope) AS in_scope,
    count(*) FILTER (for_links) AS parsed_for_links, count(*) FILTER (for_ads) AS parsed_for_ads,
    coalesce(sum(size) FILTER (for_ads), 0)::BIGINT AS parsed_bytes
FROM tested GROUP BY url_host
"""
