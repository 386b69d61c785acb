"""Jobs that extract links and fields from every fetched page without following links."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
)

from adsift.functions.expressions import required
from adsift.functions.selectors import Selector, SelectorStep, select_values
from adsift.functions.urls import extract_host, parent_domains
from adsift.operators.pages import (
    current_pages,
    extract_columns,
    extract_records,
    is_success,
    linked_key,
    prepare_for_parsing,
)
from adsift.operators.records import explode_phone_keys
from adsift.operators.sizing import repartition_if_small
from adsift.profiles import AD_BOARD, ARTICLE_FIELDS, NAVIGATION_LINKS, SiteProfile
from adsift.sources.storage import materialize
from adsift.sources.tables import read_table

__all__ = [
    "extract_record",
    "extract_name",
    "extract_category",
    "extract_number",
    "extract_links",
    "extract_next_page",
    "filter_has_next",
    "extract_all_numbers",
    "extract_by_selectors",
    "scrape_article_pages",
    "harvest_navigation_links",
]

# Each task keeps its rules in memory, so larger selector tables are applied in batches, one pass per batch.
RULES_PER_PASS = 1_000


def read_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fetches with a 2xx status. Duplicates are kept, as deduplication is cheaper after dropping the body."""
    fetches = read_table(spark, data_dir, "page_fetches")
    return repartition_if_small(fetches.filter(is_success()), "fetch_id")


def extract_record(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Extract the link, advertiser name, category and phone number text from every successful fetch.

    Each field is the first matching text node, untrimmed, or null if nothing matches.
    """
    return extract_records(
        read_successful_fetches(spark, data_dir), profile.fields, "fetch_id"
    ).distinct()


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the advertiser's name from every successful fetch."""
    return _extract_field(spark, data_dir, "name")


def extract_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the category (the grey label next to the advertiser's name) from every successful fetch."""
    return _extract_field(spark, data_dir, "category")


def extract_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the first phone number text node from every successful fetch."""
    return _extract_field(spark, data_dir, "number")


def _extract_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    parsed_fetches = extract_columns(
        read_successful_fetches(spark, data_dir), first={field: AD_BOARD.fields[field]}
    )
    return parsed_fetches.select("fetch_id", field).distinct()


def extract_links(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Extract the unresolved href of every ad anchor in every successful fetch, numbered in document order."""
    parsed_fetches = extract_columns(
        read_successful_fetches(spark, data_dir), every={"hrefs": profile.ad_links}
    )
    listings = (
        parsed_fetches.filter(size("hrefs") > 0).select("fetch_id", "hrefs").distinct()
    )
    return listings.select("fetch_id", posexplode("hrefs").alias("link_no", "href"))


def extract_next_page(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Return the fetches whose first next-page anchor has a non-empty href, with the URL key it resolves to."""
    parsed_fetches = extract_columns(
        read_successful_fetches(spark, data_dir),
        first={"next_href": profile.next_link},
        with_base=True,
    )
    next_links = parsed_fetches.filter(col("next_href") != "")
    return next_links.select(
        "fetch_id", "next_href", linked_key("next_href").alias("next_key")
    ).distinct()


def filter_has_next(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Return the pages whose latest fetch has a non-empty next-page link."""
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = prepare_for_parsing(fetches)
    pages = current_pages(
        extract_columns(fetches, first={"next_href": profile.next_link}), "next_href"
    )
    return pages.filter(col("next_href") != "").select(
        "url_key", "fetch_id", "next_href"
    )


def extract_all_numbers(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Find the phone numbers on current pages that are missed by extracting only the first phone text node.

    ``node_no`` is the zero-based index of the first phone text node that contains the number.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = prepare_for_parsing(fetches)
    pages = current_pages(
        extract_columns(fetches, every={"numbers": profile.fields["number"]}), "numbers"
    )
    text_nodes = pages.filter(size("numbers") > 1).select(
        "url_key", posexplode("numbers").alias("node_no", "number")
    )
    first_occurrences = (
        explode_phone_keys(text_nodes)
        .groupBy("url_key", "phone_key")
        .agg(F.min("node_no").alias("node_no"))
    )
    return first_occurrences.filter(col("node_no") > 0)


def extract_by_selectors(
    spark: SparkSession, data_dir: str, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Apply every rule in the ``field_selectors`` table to every successful fetch, parsing each page once per pass.

    Returns one row per fetch and matching rule, with the first match and the match count.
    """
    rule_table = read_table(spark, data_dir, "field_selectors")
    rules = rule_table.toLocalIterator()
    batch_results = (
        _apply_rules(spark, data_dir, batch) for batch in batched(rules, rules_per_pass)
    )
    current_result = next(batch_results, None) or _apply_rules(spark, data_dir, [])
    materialized_results = []
    for next_result in batch_results:
        materialized_results.append(materialize(current_result))
        current_result = next_result
    return reduce(DataFrame.union, materialized_results, current_result)


def _apply_rules(spark: SparkSession, data_dir: str, rules: Iterable[Row]) -> DataFrame:
    selectors = load_selectors(rules) or {"": Selector(())}
    # User-defined field names may contain any character, so use positional aliases until the results are exploded.
    aliased_selectors = {
        f"rule_{i}": selector for i, selector in enumerate(selectors.values())
    }
    matches = read_successful_fetches(spark, data_dir).select(
        "fetch_id", select_values("html", aliased_selectors).alias("found")
    )
    values_by_field = map_from_arrays(lit(list(selectors)), array("found.*"))
    return (
        matches.select(
            "fetch_id", explode(values_by_field).alias("field_name", "values")
        )
        .filter(size("values") > 0)
        .select(
            "fetch_id",
            "field_name",
            get("values", 0).alias("first_match"),
            size("values").alias("match_count"),
        )
        .distinct()
    )


def load_selectors(rules: Iterable[Row]) -> dict[str, Selector]:
    """Build selectors keyed by field name from rows of ``field_name``, ``steps`` and ``take_attr``."""
    return {
        rule.field_name: Selector(
            tuple(map(_step, rule.steps)), _lower_or_none(rule.take_attr)
        )
        for rule in rules
    }


def _step(step: Row | None) -> SelectorStep:
    if step is None:
        return SelectorStep()
    return SelectorStep(
        _lower_or_none(step.tag),
        step.class_token,
        _lower_or_none(step.attr_name),
        step.attr_value,
    )


def _lower_or_none(name: str | None) -> str | None:
    return name and name.lower()


def scrape_article_pages(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Selector] = ARTICLE_FIELDS
) -> DataFrame:
    """Scrape the headline, advert and footer from the article sites in ``pages``, tolerating malformed HTML."""
    pages = read_table(spark, data_dir, "pages")
    return extract_records(repartition_if_small(pages, "page_id"), fields, "page_id")


def harvest_navigation_links(
    spark: SparkSession, data_dir: str, domain: str = "example.org"
) -> DataFrame:
    """Build a crawl frontier for ``domain`` from the navigation links in ``pages``.

    Returns one row per target URL, with the number of anchors and distinct source pages that link to it.
    """
    pages = read_table(spark, data_dir, "pages")
    pages = repartition_if_small(pages.dropna(subset=["url", "html"]), "page_id")
    return (
        extract_columns(pages, every={"hrefs": NAVIGATION_LINKS}, with_base=True)
        .withColumn("href", explode("hrefs"))
        .withColumn("url_key", required(linked_key("href")))
        .filter(array_contains(parent_domains(extract_host("url_key")), domain.lower()))
        .groupBy("url_key")
        .agg(
            count("*").alias("anchors"), count_distinct("page_id").alias("source_pages")
        )
    )
