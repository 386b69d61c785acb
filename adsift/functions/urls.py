"""URL resolution and normalization using only built-in Spark expressions.

Spark's ``parse_url`` is unsuitable because it rejects the spaces, stray ``%`` and underscores that are
common in real links. None of these functions raises on malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    instr,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_url_decode,
    upper,
    url_decode,
    url_encode,
    when,
)

from adsift.functions.expressions import ColumnOrName, bind
from adsift.functions.text import WHITESPACE

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY_PATTERN = "(?://[^/?#]*+)?+"
_PATH_AND_QUERY_PATTERN = "://[^/?#]*([^#]*)"
_URL_PARTS_PATTERN = f"(?s)^({_SCHEME_PATTERN}{_AUTHORITY_PATTERN}/)([^?#]*)(.*)"
_ABSOLUTE_URL_PATTERN = (
    rf"^{_SCHEME_PATTERN}(?:(?!//)|//(?:[^/?#\[\]]++|\[[^/?#\[\]]*+\])*+(?![\[\]]))"
)

# Fast path: most URLs are already canonical (lowercase host, no query, no fragment, nothing to escape).
_CANONICAL_URL_PATTERN = r'^https?://[a-z0-9._-]++/(?:[!"$&->@-~]++|%[0-9A-F]{2})*+\z'

_HTTP_ORIGIN_PATTERN = (
    r"(?i)^https?://(?:[^/?#]*@)?+"
    rf"[^/?#:\[\]{WHITESPACE}]++(?::[^/?#\[\]{WHITESPACE}]*+)?(?![^/?#])"
)


def resolve_href(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986, without encoding, decoding or changing case.

    Returns null if the result has no scheme or has an unmatched square bracket in its authority.
    """
    return bind(
        transform(array(base, href), _trim_href),
        lambda pair: _merge_with_base(pair[0], pair[1]),
        lambda merged: _remove_dot_segments(merged.url, merged.has_path),
        lambda url: when(url.rlike(_ABSOLUTE_URL_PATTERN), url),
    )


def resolve_base_url(page_url: ColumnOrName, base_href: ColumnOrName) -> Column:
    """Return the base URL for a page's hrefs: its ``<base href>`` if valid, otherwise the page URL."""
    return coalesce(
        when(isnotnull(base_href), resolve_href(page_url, base_href)), page_url
    )


def url_key(url: ColumnOrName) -> Column:
    """Normalize a URL to its canonical key, or return null unless it is http(s) with a valid host.

    Lowercases the scheme and host, drops the fragment, percent-encodes the path and query, and sorts the
    query parameters. User info, port, path case, dot segments and duplicate parameters are preserved.
    """

    def normalize(trimmed: Column) -> Column:
        origin = bind(
            regexp_extract(trimmed, _HTTP_ORIGIN_PATTERN, 0), _lowercase_scheme_and_host
        )
        target = bind(
            percent_encoded(extract_path_and_query(trimmed)),
            _ensure_leading_slash,
            _sort_query_parameters,
        )
        return when(trimmed.rlike(_CANONICAL_URL_PATTERN), trimmed).otherwise(
            concat(origin, target)
        )

    return bind(url, _trim_href, normalize)


def percent_encoded(text: ColumnOrName) -> Column:
    """Percent-encode spaces, control characters and non-ASCII characters as UTF-8, and uppercase all escapes."""
    return bind(text, _percent_encode_unprintable, _uppercase_percent_escapes)


def strip_fragment(url: ColumnOrName) -> Column:
    """Return the URL up to its first ``#``."""
    return substring_index(url, "#", 1)


def extract_host(key: ColumnOrName) -> Column:
    """Return the host of a URL key, without user info or port."""
    return regexp_extract(key, "://(?:[^/]*@)?([^/:]*)", 1)


def extract_origin(key: ColumnOrName) -> Column:
    """Return the ``scheme://host`` of a URL key, including the port if present."""
    return regexp_replace(substring_index(key, "/", 3), "//[^/]*@", "//")


def extract_path_and_query(url: ColumnOrName) -> Column:
    """Return the path and query string of an absolute URL."""
    return regexp_extract(url, _PATH_AND_QUERY_PATTERN, 1)


def parent_domains(host: ColumnOrName) -> Column:
    """The host and every domain above it: ``m.ads.example``, ``ads.example``, ``example``."""
    return regexp_extract_all(host, lit(r"(?<![^.])(?=(.+))"), 1)


def extract_query_pairs(key: ColumnOrName) -> Column:
    """Return the ``name=value`` query pairs of a URL key, in order."""
    return regexp_extract_all(regexp_extract(key, r"\?(.*)", 1), lit("[^&]+"), 0)


def parameter_name(pair: ColumnOrName) -> Column:
    """Return the name from a ``name=value`` pair."""
    return substring_index(pair, "=", 1)


def remove_query_parameter(key: ColumnOrName, name: Column) -> Column:
    """Remove every occurrence of the query parameter ``name`` from a URL key."""
    remaining_pairs = F.filter(
        extract_query_pairs(key), lambda pair: parameter_name(pair) != name
    )
    query = bind(
        remaining_pairs, lambda pairs: when(size(pairs) > 0, array_join(pairs, "&"))
    )
    return concat(
        substring_index(key, "?", 1), coalesce(concat(lit("?"), query), lit(""))
    )


def link_pattern(page_key: ColumnOrName, key: ColumnOrName) -> Column:
    """Build a Python regex matching the common forms of a link from ``page_key`` to ``key`` on the same site.

    The regex is matched against the href, a newline and the page's ``<base href>``, if any. Every full match
    resolves to ``key``. It accepts absolute and root-relative hrefs and, when there is no base, hrefs made of just
    the last path segment or the query. Query parameters may be in any order, and percent-encoding is optional.
    Returns null if such links would not resolve to ``key``.
    """

    def build_pattern(
        origin: Column, path: Column, page_path: Column, pairs: Column
    ) -> Column:
        basename, (directory, page_directory) = substring_index(path, "/", -1), map(
            _folder, (path, page_path)
        )

        def combine_patterns(part_patterns: Column) -> Column:
            basename_only = when(
                (directory == page_directory) & basename.rlike("^[^:]+$"),
                part_patterns[1],
            )
            query_only = when((path == page_path) & (size(pairs) > 0), "")
            return format_string(
                r"(?:(?:%1$s)?%2$s|(?=.*\n\Z)(?:%3$s))%4$s(?:#.*)?\n(?:(?:%1$s)?/(?!/).*)?",
                _escape_regex(origin),
                part_patterns[0],
                concat_ws("|", lit("(?!)"), basename_only, query_only),
                _query_pattern(F.slice(part_patterns, 3, size(pairs))),
            )

        is_supported = (
            ~origin.rlike("[^!-~]")
            & ~path.rlike(r"^//|/\.")
            & (array_distinct(pairs) == pairs)
        )
        return when(
            is_supported,
            bind(
                transform(
                    concat(array(path, basename), pairs), _encoding_variants_pattern
                ),
                combine_patterns,
            ),
        )

    origin, page_origin = (substring_index(url, "/", 3) for url in (key, page_key))
    paths = (
        substring_index(extract_path_and_query(url), "?", 1) for url in (key, page_key)
    )
    parts = struct(
        array(origin, *paths).alias("texts"), extract_query_pairs(key).alias("pairs")
    )
    return when(
        origin == page_origin,
        bind(parts, lambda x: build_pattern(*(x.texts[i] for i in range(3)), x.pairs)),
    )


def _folder(path: Column) -> Column:
    return regexp_extract(path, "^.*/", 0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[\p{Punct}&&[^%=]]", r"\\$0")


def _encoding_variants_pattern(part: Column) -> Column:
    """Build a regex matching a URL key component with case-insensitive escapes, or decoded if that round-trips."""

    def build_alternation(decoded: Column) -> Column:
        round_trips = (
            part.contains("%")
            & (percent_encoded(decoded) == part)
            & ~decoded.rlike(r"\p{Cntrl}|^ | \z")
        )
        escaped = regexp_replace(_escape_regex(part), "%([0-9A-F]{2})", "%(?i:$1)")
        return format_string(
            "(?:%s)", concat_ws("|", escaped, when(round_trips, _escape_regex(decoded)))
        )

    return bind(try_url_decode(replace(part, lit("+"), lit("%2B"))), build_alternation)


def _query_pattern(pairs: Column) -> Column:
    """Build a regex matching exactly these distinct pairs in any order, by checking each pair and the total count."""

    def build_lookahead(pair: Column) -> Column:
        with_optional_equals = regexp_replace(pair, r"^(\(\?:[^=]+=)\)$", "$1?)")
        return format_string(r"(?=(?:[^#\n]*&)?%s[&#\n])", with_optional_equals)

    lookaheads = array_join(transform(pairs, build_lookahead), "")
    query = format_string(
        r"\?%s&*(?:[^&#\n]+&+){%d}[^&#\n]+&*", lookaheads, size(pairs) - 1
    )
    return when(size(pairs) > 0, query).otherwise("")


def _trim_href(text: Column) -> Column:
    """Trim ASCII whitespace. ``btrim`` with a character set is slow, so it only runs when an end may need trimming."""
    is_trimmed = least(F.ascii(text), F.ascii(substring(text, -1, 1))) > ord(" ")
    return when(is_trimmed, text).otherwise(btrim(text, lit(" \t\n\v\f\r")))


def _merge_with_base(base: Column, href: Column) -> Column:
    """Prepend as much of the base URL as the start of the href requires (RFC 3986 section 5.2.2)."""
    base_directory = regexp_extract(
        base, f"^{_SCHEME_PATTERN}{_AUTHORITY_PATTERN}(?:[^?#]*/)?", 0
    )
    prefix = (
        when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), regexp_extract(base, f"^{_SCHEME_PATTERN}", 0))
        .when(
            href.startswith("/"),
            regexp_extract(base, f"^{_SCHEME_PATTERN}{_AUTHORITY_PATTERN}", 0),
        )
        .when(href.startswith("?"), regexp_extract(base, "^[^?#]*", 0))
        .when(href.startswith("#") | (href == ""), strip_fragment(base))
        .otherwise(regexp_replace(base_directory, r"^[^:]*://[^/]*\z", "$0/"))
    )
    return struct(
        concat(prefix, href).alias("url"), href.rlike("^[^?#]").alias("has_path")
    )


def _remove_dot_segments(url: Column, has_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .otherwise(concat(acc, array(segment)))
        )

    root, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    may_have_dots = has_path & url.contains("/.") & url.rlike(_URL_PARTS_PATTERN)
    return when(may_have_dots, concat(root, normalized_path, suffix)).otherwise(url)


def _percent_encode_unprintable(text: Column) -> Column:
    """``url_encode`` escapes too many characters, so double-encode the required escapes and then decode once."""
    double_encoded = regexp_replace(url_encode(text), "%(?=[0189A-F]|7F)", "%25")
    return when(
        text.rlike("[^!-~]"),
        url_decode(replace(double_encoded, lit("+"), lit("%2520"))),
    ).otherwise(text)


def _uppercase_percent_escapes(text: Column) -> Column:
    tokens = regexp_extract_all(text, lit(r"%\p{XDigit}{2}|%|[^%]+"), 0)
    uppercased = transform(
        tokens, lambda token: when(token.startswith("%"), upper(token)).otherwise(token)
    )
    return when(text.rlike("%[0-9A-F]?[a-f]"), array_join(uppercased, "")).otherwise(
        text
    )


def _lowercase_scheme_and_host(root: Column) -> Column:
    """Lowercase the scheme and host, preserving the case of user info. Returns null for an empty ``root``."""
    scheme = substring_index(root, ":", 1)
    host = substring_index(root, "@", -1)
    with_user_info = concat(
        lower(scheme), regexp_extract(root, "://[^/]*@", 0), lower(host)
    )
    return when(root.contains("@"), with_user_info).when(root != "", lower(root))


def _ensure_leading_slash(target: Column) -> Column:
    return when(target.startswith("/"), target).otherwise(concat(lit("/"), target))


def _sort_query_parameters(target: Column) -> Column:
    # Percent-encoded text contains no spaces, and a space sorts before every other character. Using it as the
    # name/value separator therefore makes a plain sort order the pairs by name, then value.
    query = substr(target, instr(target, "?") + 1)
    space_separated = regexp_replace(query, "(?=[^&])([^&=]*)=?([^&]*)", "$1 $2")
    pairs = sort_array(regexp_extract_all(space_separated, lit("[^&]+"), 0))
    sorted_query = replace(array_join(pairs, "&"), lit(" "), lit("="))
    sorted_target = concat(substring_index(target, "?", 1), lit("?"), sorted_query)
    return when(
        target.contains("?"), regexp_replace(sorted_target, "^([^?]*+)[?]$", "$1")
    ).otherwise(target)
