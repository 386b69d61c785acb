"""DuckDB SQL reference queries for the jobs in ``advertisers``."""

from adsift.plans.shared_sql import MENTIONS, trimmed

PHONE_DIRECTORY = f"""
WITH ads AS (
    SELECT phone_key, scraped_at, nullif({trimmed("name")}, '') AS ad_name,
        nullif({trimmed("category")}, '') AS ad_category
    FROM {MENTIONS} WHERE is_newest
), voted AS (
    SELECT *, count(ad_name) OVER (PARTITION BY phone_key, ad_name) AS name_votes,
        count(ad_category) OVER (PARTITION BY phone_key, ad_category) AS category_votes
    FROM ads
)
SELECT phone_key, first(ad_name ORDER BY name_votes DESC, ad_name) AS name,
    first(ad_category ORDER BY category_votes DESC, ad_category) AS category,
    count(*) AS ads, count(DISTINCT ad_name) AS name_count, max(scraped_at) AS last_seen_at
FROM voted GROUP BY phone_key
"""

TOP_ADVERTISERS = f"""
SELECT run_date, category_key,
    CAST(row_number() OVER (PARTITION BY run_date, category_key ORDER BY ads DESC, phone_key) AS int) AS place,
    phone_key, ads
FROM (SELECT run_date, category_key, phone_key, count(DISTINCT link) AS ads FROM {MENTIONS} GROUP BY ALL)
QUALIFY place <= 10
"""

PHONE_COHORTS = f"""
WITH phones AS (SELECT min(run_date) AS cohort_date, list(run_date) AS active FROM {MENTIONS} GROUP BY phone_key)
SELECT cohort_date, run_date, count(*) AS cohort_phones,
    count(*) FILTER (list_contains(active, run_date)) AS active_phones, active_phones / cohort_phones AS retention
FROM phones JOIN (SELECT DISTINCT run_date FROM ad_records) ON run_date >= cohort_date
GROUP BY cohort_date, run_date
"""

ADVERTISER_CLUSTERS = f"""
WITH RECURSIVE mentions AS (SELECT link, phone_key, phone_keys FROM {MENTIONS}),
linked AS (SELECT DISTINCT phone_key, unnest(phone_keys) AS other FROM mentions),
reach AS (
    SELECT * FROM linked
    UNION
    SELECT reach.phone_key, linked.other FROM reach JOIN linked ON reach.other = linked.phone_key
),
clusters AS (SELECT phone_key, min(other) AS cluster_key FROM reach GROUP BY phone_key),
sizes AS (
    SELECT cluster_key, count(DISTINCT phone_key) AS cluster_phones, count(DISTINCT link) AS cluster_ads
    FROM mentions JOIN clusters USING (phone_key) GROUP BY cluster_key
)
SELECT * FROM clusters JOIN sizes USING (cluster_key)
"""
