"""DuckDB reference queries for the jobs in ``workbooks``."""

XLSX_WRITE = """
SELECT run_date, nullif(link, '') AS link, nullif(name, '') AS name, nullif(category, '') AS category,
    nullif(number, '') AS number
FROM (SELECT DISTINCT * FROM ad_records WHERE concat(link, name, category, number) != '')
"""
