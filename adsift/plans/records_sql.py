"""DuckDB SQL reference queries for the jobs in ``records``."""

from adsift.plans.shared_sql import PHONE_PIECES, RECORDS, trimmed, with_url_key

VALIDATE_AD_RECORDS = f"""
SELECT record_id,
    list_filter([
        CASE WHEN url_key IS NULL THEN 'bad_link' END,
        CASE WHEN coalesce({trimmed("name")}, '') = '' THEN 'no_name' END,
        CASE WHEN category_key = '' THEN 'no_category' END,
        CASE WHEN len(phone_keys) = 0 THEN 'no_phone' END,
        CASE WHEN len(list_filter({PHONE_PIECES}, lambda piece: {trimmed("piece")} != ''
            AND length(regexp_replace(piece, '[^0-9]', '', 'g')) NOT BETWEEN 7 AND 15)) > 0 THEN 'bad_piece' END
    ], lambda problem: problem IS NOT NULL) AS problems,
    url_key IS NOT NULL AND len(phone_keys) > 0 AS accepted
FROM {with_url_key(RECORDS, "link")}
"""

REVIEW_SAMPLE = f"""
SELECT record_id, run_date, category_key, link, name, number,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM {RECORDS}
WHERE is_newest_of_run
WINDOW stratum AS (PARTITION BY run_date, category_key)
QUALIFY row_number() OVER (PARTITION BY run_date, category_key ORDER BY sha256(link)) <= 20
"""

AD_CONTACT_HISTORY = """
WITH states AS (
    SELECT *, [name, category, number] AS state FROM ad_records
    QUALIFY row_number() OVER (PARTITION BY link, scraped_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY link ORDER BY scraped_at)
)
SELECT link, CAST(row_number() OVER ad AS int) AS version_no, name, category, number,
    scraped_at AS valid_from, lead(scraped_at) OVER ad AS valid_to
FROM changes
WINDOW ad AS (PARTITION BY link ORDER BY scraped_at)
"""

CRAWL_RUN_DIFF = f"""
WITH states AS (SELECT *, [name, category, number] AS state FROM {RECORDS} WHERE is_newest_of_run),
runs AS (SELECT DISTINCT run_no, run_date FROM states WHERE run_no > 1)
SELECT runs.run_date, coalesce(later.link, earlier.link) AS link,
    CASE WHEN earlier.link IS NULL THEN 'added' WHEN later.link IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    earlier.number AS old_number, later.number AS new_number
FROM states later
FULL JOIN states earlier ON later.link = earlier.link AND later.run_no = earlier.run_no + 1
JOIN runs ON runs.run_no = coalesce(later.run_no, earlier.run_no + 1)
WHERE later.state IS DISTINCT FROM earlier.state
"""

AD_SURVIVAL = f"""
WITH ads AS (
    SELECT any_value(category_key) FILTER (is_newest) AS category_key,
        CAST(max(run_no) - min(run_no) + 1 AS int) AS lifetime,
        max(run_date) < (SELECT max(run_date) FROM ad_records) AS has_ended
    FROM {RECORDS} GROUP BY link
), lifetimes AS (
    SELECT category_key, lifetime,
        CAST(sum(count(*)) OVER (PARTITION BY category_key ORDER BY lifetime DESC) AS bigint) AS at_risk,
        count(*) FILTER (has_ended) AS ended
    FROM ads GROUP BY category_key, lifetime
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category_key ORDER BY lifetime) AS survival
FROM lifetimes
"""

CATEGORY_SUMMARY = f"""
SELECT run_date, category_key, count(DISTINCT record_id) AS records, count(DISTINCT link) AS ads,
    count(DISTINCT link) FILTER (phone_key IS NOT NULL) AS ads_with_phone, count(DISTINCT phone_key) AS phones
FROM (SELECT *, unnest(list_append(phone_keys, NULL)) AS phone_key FROM {RECORDS})
GROUP BY CUBE (run_date, category_key)
"""
