"""Parse ``robots.txt`` files and match URLs against their rules (RFC 9309) using built-in expressions.

Each file is one row, with its rules stored as an array of ``(pattern, allow, ...)`` in precedence order, so
checking a URL takes a single many-to-one join on its origin. Large files are handled by ``operators.robots_index``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from adsift.functions.expressions import ColumnOrName, bind, column
from adsift.functions.text import strip_byte_order_mark
from adsift.functions.urls import extract_path_and_query, percent_encoded

DEFAULT_AGENT = "adbot"
ROBOTS_PATH = "/robots.txt"

_DIRECTIVE_PATTERN = (
    r"(?i)(?<![^\r\n])[ \t]*+((?:user-agent|allow|disallow)[ \t]*+:[^#\r\n]*)"
)
_AGENT_GROUP_PATTERN = r"(?dm)^(?:user-agent:.*\n)++(?:(?:dis)?allow:.*\n)*+"


def is_robots_file(url_key: ColumnOrName) -> Column:
    """Return whether a URL key is exactly an origin followed by ``/robots.txt``."""
    return column(url_key).rlike(rf"^https?://[^/@]++\Q{ROBOTS_PATH}\E\z")


def parse_robots_rules(text: ColumnOrName, agent: str = DEFAULT_AGENT) -> Column:
    """Parse the distinct rules that apply to ``agent``, falling back to the ``*`` groups if none names it."""

    def select_applicable_groups(groups: Column) -> Column:
        agent_groups = F.filter(
            groups, lambda group: array_contains(group, f"user-agent:{agent.lower()}")
        )
        wildcard_groups = F.filter(
            groups, lambda group: array_contains(group, "user-agent:*")
        )
        return when(size(agent_groups) > 0, agent_groups).otherwise(wildcard_groups)

    def parse_rule(line: Column) -> Column:
        return struct(
            _directive_value(line).alias("pattern"),
            line.startswith("allow").alias("allow"),
        )

    lines = regexp_extract_all(strip_byte_order_mark(text), lit(_DIRECTIVE_PATTERN), 1)
    blocks = regexp_extract_all(
        array_join(transform(lines, _normalize_directive), ""),
        lit(_AGENT_GROUP_PATTERN),
        0,
    )
    groups = bind(
        transform(blocks, lambda block: split(block, "\n")), select_applicable_groups
    )
    rule_lines = F.filter(
        flatten(groups), lambda line: line.rlike("(?s)^(?:dis)?allow:.")
    )
    # Deduplicate before parsing: array_distinct hashes strings but compares structs pairwise.
    distinct_lines = array_distinct(transform(rule_lines, percent_encoded))
    return sort_array(transform(transform(distinct_lines, parse_rule), _compile_rule))


def disallow_all_rules() -> Column:
    """Return a rule array that disallows every path of an origin."""
    return array(
        _compile_rule(struct(lit("/").alias("pattern"), lit(False).alias("allow")))
    )


def find_disallow_pattern(rules: ColumnOrName, url_key: ColumnOrName) -> Column:
    """Return the Disallow pattern that blocks a URL key, or null if it is allowed or ``rules`` is null."""
    return bind(
        extract_path_and_query(url_key),
        lambda path: find_matching_rule(rules, path),
        lambda rule: when(~rule.allow, rule.pattern),
    )


def find_matching_rule(rules: ColumnOrName, path: Column) -> Column:
    """Return the first rule that matches a URL key's path and query, or null if none matches."""

    def matches(rule: Column) -> Column:
        wildcards_match = path.contains(rule.tail) & rlike(path, rule.regex)
        return path.startswith(rule.head) & (rule.regex.isNull() | wildcards_match)

    return get(F.filter(rules, matches), 0)


def _directive_value(line: Column) -> Column:
    return substr(line, instr(line, ":") + 1)


def _normalize_directive(line: Column) -> Column:
    """Format a directive as ``field:value`` plus a newline, lowercasing field and agent names."""
    value = _directive_value(when(line.ilike("user%"), lower(line)).otherwise(line))
    field = lower(regexp_extract(line, "^[A-Za-z-]+", 0))
    return concat(field, lit(":"), btrim(value, lit(" \t")), lit("\n"))


def _compile_rule(rule: Column) -> Column:
    """Compile a rule into a struct that sorts by precedence: longest pattern first, then Allow before Disallow.

    ``head`` and ``tail`` are the literal prefix before the first wildcard and suffix after the last; they resolve
    most rules without a regex. The regex uses atomic groups to match each inner literal at its first occurrence,
    so a pattern with many wildcards cannot stall a task through catastrophic backtracking.
    """
    unanchored = regexp_replace(rule.pattern, "[$]$", "")
    escaped = regexp_replace(rule.pattern, r"[^\w*$]|[$](?!$)", r"\\$0")
    atomic = regexp_replace(escaped, "[*]([^*]*+)(?=[*])", "(?>*?$1)")
    regex = concat(lit("^"), replace(atomic, lit("*"), lit(".*")))
    return struct(
        (-2 * length(rule.pattern) - rule.allow.cast("int")).alias("precedence"),
        rule.pattern.alias("pattern"),
        rule.allow.alias("allow"),
        substring_index(unanchored, "*", 1).alias("head"),
        substring_index(unanchored, "*", -1).alias("tail"),
        when(rule.pattern.rlike("[*]|[$]$"), regex).alias("regex"),
    )
