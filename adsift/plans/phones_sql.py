"""DuckDB SQL reference queries for the jobs in ``phones``."""

from adsift.plans.shared_sql import PHONE_PIECES, phone_keys

_PIECE_ROWS = f"""(
    SELECT * EXCLUDE (pieces), CAST(generate_subscripts(pieces, 1) - 1 AS int) AS piece_no, unnest(pieces) AS phone
    FROM (SELECT record_id, link, name, category, number, coalesce({PHONE_PIECES}, [NULL]) AS pieces FROM ad_records)
)"""

SPLIT_PHONES = f"SELECT record_id, link, name, category, number, {PHONE_PIECES} AS phone FROM ad_records"

EXPLODE_PHONES = f"SELECT * FROM {_PIECE_ROWS}"

RESET_ROW_INDEX = f"""
SELECT row_number() OVER (ORDER BY record_id, piece_no) - 1 AS row_index, *
FROM (SELECT DISTINCT record_id, piece_no, phone FROM {_PIECE_ROWS})
"""

NORMALIZE_PHONES = f"""
SELECT DISTINCT record_id, piece_no, phone,
    nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '^[0-9]{{7,15}}$'), '') AS phone_key
FROM {_PIECE_ROWS}
WHERE phone != ''
"""

RECOVER_MISSED_PHONES = rf"""
WITH parts AS (
    SELECT record_id,
        unnest(regexp_extract_all(translate(phone, '０１２３４５６７８９', '0123456789'), '[0-9().\p{{Pd}}\p{{Zs}}]+')) AS part
    FROM ({NORMALIZE_PHONES}) WHERE phone_key IS NULL
)
SELECT record_id, unnest({phone_keys("part")}) AS phone_key FROM parts
EXCEPT
SELECT record_id, phone_key FROM ({NORMALIZE_PHONES})
"""
