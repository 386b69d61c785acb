"""DuckDB SQL reference queries for the jobs in ``feeds``."""

FEED_EXPORT = r"""
WITH ads AS (SELECT link, name, category, number FROM (SELECT DISTINCT * FROM ad_records))
SELECT 'jsonlines' AS feed_format, * FROM ads
UNION ALL
SELECT 'json', * FROM ads
UNION ALL
SELECT 'csv', nullif(COLUMNS(*), '') FROM ads
UNION ALL
SELECT 'xml', nullif(regexp_replace(COLUMNS(*), '[^\t\n\r -\x{fffd}\x{10000}-\x{10ffff}]', chr(65533), 'g'), '')
FROM ads
"""
