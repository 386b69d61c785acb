"""Building blocks of the ``*_sql`` modules, which state in DuckDB SQL what the jobs beside them return.

The statements are written for plainness, not for scale. The tests compare each job with its statement.
"""


def _percent_encode(text: str) -> str:
    return f"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '(?s)%[0-9a-fA-F]{{2}}|.'),
        lambda c: CASE WHEN c[1] = '%' THEN upper(c) WHEN c BETWEEN '!' AND '~' THEN c ELSE url_encode(c) END
    ), ''), '')"""


def with_url_key(table: str, url: str = "url") -> str:
    """A subquery of all rows of ``table``, with the ``url_key`` of a column."""
    return rf"""(
        WITH parsed AS (
            SELECT *, regexp_extract(
                regexp_replace({url}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'),
                '(?s)^([hH][tT][tT][pP][sS]?://)([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)',
                ['scheme', 'login', 'server', 'path', 'query']) AS parts
            FROM {table}
        ), paired AS (
            SELECT *, list_sort(list_transform(
                regexp_extract_all({_percent_encode("parts.query")}, '[^&]+'),
                lambda piece: [split_part(piece, '=', 1), regexp_extract(piece, '=(.*)', 1)])) AS pairs
            FROM parsed
        )
        SELECT * EXCLUDE (parts, pairs),
            CASE WHEN NOT regexp_matches(parts.server, '^$|^:|[\[\]\t-\r\x85\pZ]') THEN concat(
                lower(parts.scheme), parts.login, lower(parts.server),
                coalesce(nullif({_percent_encode("parts.path")}, ''), '/'),
                '?' || nullif(array_to_string(list_transform(pairs, lambda p: p[1] || '=' || p[2]), '&'), '')
            ) END AS url_key
        FROM paired
    )"""


def with_resolved_url(table: str, base: str, href: str, name: str) -> str:
    """A subquery of all rows of ``table``, with the absolute URL that ``href`` stands for at ``base`` as ``name``."""

    def parts(url: str) -> str:
        return rf"""regexp_extract(
            regexp_replace({url}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'),
            '(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?',
            ['scheme', 'authority', 'path', 'query', 'fragment'])"""

    return rf"""(
        WITH parsed AS (SELECT *, {parts(base)} AS b, {parts(href)} AS r FROM {table}),
        merged AS (
            SELECT *, r.scheme || r.authority != '' AS stands_alone, if(stands_alone, r, b).authority AS authority,
                CASE WHEN stands_alone OR starts_with(r.path, '/') THEN r.path
                     WHEN r.path = '' THEN b.path
                     WHEN b.authority != '' AND b.path = '' THEN '/' || r.path
                     ELSE regexp_replace(b.path, '[^/]*$', '') || r.path END AS dotted
            FROM parsed
        ), stepped AS (
            SELECT *, [''] || regexp_extract_all(regexp_replace(dotted, '/\.\.?$', '\0/'), '/[^/]*') AS segments
            FROM merged
        )
        SELECT * EXCLUDE (b, r, stands_alone, authority, dotted, segments),
            CASE WHEN regexp_full_match(authority, '([^\[\]]|\[[^\[\]]*\])*') THEN
                coalesce(nullif(r.scheme, ''), nullif(b.scheme, '')) || authority
                || if(r.path = '' OR NOT starts_with(dotted, '/'), dotted, list_reduce(segments, lambda kept, segment:
                    CASE segment WHEN '/.' THEN kept WHEN '/..' THEN regexp_replace(kept, '/[^/]*$', '')
                    ELSE kept || segment END))
                || if(stands_alone OR r.path || r.query != '', r.query, b.query) || r.fragment
            END AS {name}
        FROM stepped
    )"""


def host_of(key: str) -> str:
    """An expression for the host of a URL key."""
    return f"regexp_extract({key}, '://(?:[^/]*@)?([^/:]*)', 1)"


def origin_of(key: str) -> str:
    """An expression for the scheme, host and port of a URL key."""
    return rf"regexp_replace({key}, '(?s)://(?:[^/]*@)?([^/]*).*', '://\1')"


def is_onsite(key: str) -> str:
    """A test of whether a URL key is on an allowed domain."""
    is_below = f"ends_with('.' || {host_of(key)}, '.' || lower(domain_name))"
    return f"EXISTS (FROM allowed_domains WHERE domain_name != '' AND {is_below})"


def winning_robots_rules(table: str) -> str:
    """A subquery of each ``url_key`` in ``table`` that a robots rule matches, with the rule that prevails."""
    return rf"""(
        SELECT * FROM (SELECT DISTINCT url_key, {origin_of("url_key")} AS origin FROM {table})
        JOIN {ROBOTS_RULES} USING (origin)
        WHERE regexp_full_match(
            regexp_extract(url_key, '://[^/]*(.*)', 1),
            replace(regexp_escape(if(ends_with(pattern, '$'), left(pattern, -1), pattern || '*')), '\*', '.*'))
        QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY length(pattern) DESC, allow DESC, pattern) = 1
    )"""


def trimmed(text: str) -> str:
    """An expression for ``text`` without Unicode white space at its ends."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def phone_keys(text: str) -> str:
    """An expression for the list of distinct phone keys in ``text``."""
    digits = f"list_transform(string_split(coalesce({text}, ''), ','), lambda p: regexp_replace(p, '[^0-9]', '', 'g'))"
    return f"list_distinct(list_filter({digits}, lambda digits: length(digits) BETWEEN 7 AND 15))"


def without_parameter(name: str) -> str:
    """An expression for ``url_key`` without the pairs whose name is the expression ``name``."""
    others = f"array_to_string(list_filter({QUERY_PAIRS}, lambda pair: split_part(pair, '=', 1) != {name}), '&')"
    return f"concat(split_part(url_key, '?', 1), '?' || nullif({others}, ''))"


QUERY_PAIRS = r"regexp_extract_all(regexp_extract(url_key, '\?(.*)', 1), '[^&]+')"

PHONE_PIECES = r"string_split_regex(number, ',[\t-\r\x1c-\x1f\x85\pZ]*')"

FETCHES = (
    f"(SELECT DISTINCT * FROM {with_url_key('page_fetches')} WHERE url_key IS NOT NULL)"
)

CURRENT_PAGES = f"""(
    SELECT * FROM {FETCHES}
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

IS_ROBOTS_FILE = r"regexp_full_match(url_key, 'https?://[^/@]+/robots\.txt')"

ROBOTS_RULES = rf"""(
    WITH files AS (
        SELECT {origin_of("url_key")} AS origin,
            string_split_regex(regexp_replace(html, '^\x{{FEFF}}', ''), '[\r\n]') AS lines
        FROM {CURRENT_PAGES} WHERE {IS_ROBOTS_FILE} AND status BETWEEN 200 AND 299
    ), split AS (
        SELECT origin, generate_subscripts(lines, 1) AS line_no, regexp_extract(
            unnest(lines), '^[ \t]*([A-Za-z-]+)[ \t]*:[ \t]*([^#]*?)[ \t]*(?:#|$)', ['field', 'content']) AS line
        FROM files
    ), fields AS (
        SELECT origin, line_no, lower(line.field) AS field, line.content AS content,
            lag(lower(line.field), 1, '') OVER (PARTITION BY origin ORDER BY line_no) AS field_before
        FROM split WHERE lower(line.field) IN ('user-agent', 'allow', 'disallow')
    ), grouped AS (
        SELECT *, count(*) FILTER (field = 'user-agent' AND field_before != field)
            OVER (PARTITION BY origin ORDER BY line_no) AS group_no
        FROM fields
    ), ranked AS (
        SELECT *, max(list_position(['*', 'adbot'], lower(content))) FILTER (field = 'user-agent')
            OVER (PARTITION BY origin, group_no) AS fit
        FROM grouped
    )
    SELECT DISTINCT origin, {_percent_encode("content")} AS pattern, field = 'allow' AS allow
    FROM (FROM ranked QUALIFY fit = max(fit) OVER (PARTITION BY origin)) WHERE field != 'user-agent' AND content != ''
)"""

REQUESTS = f"(SELECT DISTINCT * FROM {with_url_key('crawl_requests')})"

RECORDS = f"""(
    SELECT *,
        coalesce(lower({trimmed("category")}), '') AS category_key,
        {phone_keys("number")} AS phone_keys,
        row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, record_id DESC) = 1 AS is_newest,
        row_number() OVER (PARTITION BY link, run_date ORDER BY scraped_at DESC, record_id DESC) = 1
            AS is_newest_of_run,
        dense_rank() OVER (ORDER BY run_date) AS run_no
    FROM (SELECT DISTINCT * FROM ad_records)
)"""

MENTIONS = f"(SELECT *, unnest(phone_keys) AS phone_key FROM {RECORDS})"
