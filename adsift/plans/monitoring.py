"""Reports on the fetch log: volume, selector drift, robots.txt compliance and page change rates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    grouping,
    isnotnull,
    isnull,
    lit,
    log,
    min_by,
    octet_length,
    sha2,
    stack,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from adsift.functions.robots import DEFAULT_AGENT, find_disallow_pattern, is_robots_file
from adsift.functions.times import HOUR, days_between, time_bucket_start, utc_date
from adsift.functions.urls import (
    extract_origin,
    parameter_name,
    extract_query_pairs,
    remove_query_parameter,
)
from adsift.operators.download import MAX_CONCURRENT_REQUESTS, MAX_REQUESTS_PER_HOST
from adsift.operators.joins import lookup_join, ensure_size_estimate
from adsift.operators.pages import (
    FETCH_ORDER,
    current_pages,
    extract_columns,
    is_success,
    with_url_key,
)
from adsift.operators.policy import get_rules_by_origin, rules_of_fetch
from adsift.operators.robots_index import RobotsIndex
from adsift.operators.versions import as_of_join, count_changes, get_latest_per_key
from adsift.plans.extraction import read_successful_fetches
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.storage import materialize
from adsift.sources.tables import read_table

__all__ = [
    "fetch_status_rollup",
    "selector_drift",
    "robots_compliance_audit",
    "page_change_rates",
    "ignorable_url_parameters",
    "recrawl_priorities",
    "peak_concurrency",
]


def fetch_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetches, response classes, bytes and download time per host and day, per host, and overall."""
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = fetches.select(
        "fetch_id",
        "host",
        utc_date("fetched_at").alias("fetch_date"),
        "status",
        zeroifnull(octet_length("html")).alias("html_bytes"),
        "elapsed_ms",
    )
    is_redirect = col("status").between(300, 399)
    report = (
        fetches.distinct()
        .rollup("host", "fetch_date")
        .agg(
            when(grouping("host") == 1, "all")
            .when(grouping("fetch_date") == 1, "host")
            .otherwise("host_day")
            .alias("grain"),
            count("*").alias("fetches"),
            count_if(is_success()).alias("successes"),
            count_if(is_redirect).alias("redirects"),
            count_if(~is_success() & ~is_redirect).alias("failures"),
            F.sum("html_bytes").alias("html_bytes"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )
    report = report.select("grain", *report.drop("grain").columns)
    if fetches.isEmpty():
        # A rollup over empty input omits the grand total row.
        return spark.createDataFrame(
            [("all", None, None, 0, 0, 0, 0, 0, None)], report.schema
        )
    return report


def selector_drift(
    spark: SparkSession,
    data_dir: str,
    min_fetches: int = 5,
    tolerated_share: float = 0.5,
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Detect the days on which a field's selector stops matching a host's ad pages, e.g. after a layout change.

    A day is flagged as ``drifted`` if it has at least ``min_fetches`` and its match rate is below
    ``tolerated_share`` times the baseline rate over all the host's earlier days.
    """
    ads = read_successful_fetches(spark, data_dir).filter(
        col("url").rlike(profile.ad_url_pattern)
    )
    fields = list(profile.fields)
    daily_counts = (
        extract_columns(ads, first=profile.fields)
        .withColumns(
            {name: isnotnull(name) for name in fields}
            | {"fetch_date": utc_date("fetched_at")}
        )
        .select("fetch_id", "host", "fetch_date", *fields)
        .distinct()
        .groupBy("host", "fetch_date")
        .agg(
            count("*").alias("ad_fetches"),
            *[count_if(name).alias(name) for name in fields],
        )
        .unpivot(["host", "fetch_date", "ad_fetches"], fields, "field_name", "matched")
        .select("host", "fetch_date", "field_name", "ad_fetches", "matched")
    )
    baseline_window = (
        Window.partitionBy("host", "field_name")
        .orderBy("fetch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    below_threshold = (
        col("matched") / col("ad_fetches") < col("earlier_rate") * tolerated_share
    )
    baseline_rate = F.sum("matched").over(baseline_window) / F.sum("ad_fetches").over(
        baseline_window
    )
    drifted = coalesce((col("ad_fetches") >= min_fetches) & below_threshold, lit(False))
    return daily_counts.withColumn("earlier_rate", baseline_rate).withColumn(
        "drifted", drifted
    )


def robots_compliance_audit(
    spark: SparkSession, data_dir: str, agent: str = DEFAULT_AGENT
) -> DataFrame:
    """Find fetches disallowed by the robots.txt known at fetch time, and flag whether the latest one allows them."""
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = with_url_key(fetches)
    fetches = materialize(
        fetches.select("url_key", *FETCH_ORDER, rules_of_fetch(agent)).distinct()
    )
    fetches = fetches.withColumn("origin", extract_origin("url_key"))
    robots_files = ensure_size_estimate(fetches.filter(is_robots_file("url_key")))
    pages = fetches.filter(~is_robots_file("url_key")).drop("rules")
    matched = as_of_join(
        pages, robots_files.select("origin", *FETCH_ORDER), "origin", "fetched_at"
    )
    fetch_to_robots = matched.select(
        "fetch_id", "url_key", col("match.fetch_id").alias("robots_fetch_id")
    )
    rules = robots_files.select(col("fetch_id").alias("robots_fetch_id"), "rules")
    violations = (
        lookup_join(fetch_to_robots, rules, "robots_fetch_id", "inner")
        .select(
            *fetch_to_robots.columns,
            find_disallow_pattern("rules", "url_key").alias("pattern"),
        )
        .filter(isnotnull("pattern"))
    )
    rechecked = RobotsIndex(
        get_rules_by_origin(get_latest_per_key(robots_files, ["url_key"], FETCH_ORDER))
    ).mark(violations)
    return rechecked.select(
        *violations.columns, col("permitted").alias("permitted_now")
    )


def page_change_rates(
    spark: SparkSession, data_dir: str, profile: SiteProfile = AD_BOARD
) -> DataFrame:
    """Count how often each page's body and contact details changed between fetches, to set recrawl intervals."""
    fetches = with_url_key(
        read_successful_fetches(spark, data_dir).filter(isnotnull("html"))
    )
    snapshots = extract_columns(fetches, first=profile.fields).select(
        "url_key",
        *FETCH_ORDER,
        _body_digest(),
        struct(*profile.fields).alias("contact"),
    )
    change_counters = {"body_changes": "body", "contact_changes": "contact"}
    observed_days = days_between("first_at", "last_at")
    return (
        count_changes(snapshots.distinct(), "url_key", FETCH_ORDER, change_counters)
        .filter(col("versions") > 1)
        .select(
            "url_key",
            col("versions").alias("fetches"),
            *change_counters,
            try_divide("body_changes", observed_days).alias("changes_per_day"),
        )
    )


def ignorable_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query parameters, such as tracking tags, that do not change the page.

    Each page is joined to the same URL without the parameter (``twin_key``); ``same_share`` is the fraction
    of matched pairs with identical bodies.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    pages = current_pages(fetches, _body_digest())
    pages = materialize(
        pages.filter(is_success() & isnotnull("body")).select("url_key", "body")
    )
    parameter_names = array_distinct(
        transform(extract_query_pairs("url_key"), parameter_name)
    )
    variants = pages.withColumn("parameter_name", explode(parameter_names)).withColumn(
        "twin_key", remove_query_parameter("url_key", col("parameter_name"))
    )
    return (
        lookup_join(variants, pages.toDF("twin_key", "twin_body"), "twin_key")
        .groupBy("parameter_name")
        .agg(
            count("*").alias("url_count"),
            count("twin_body").alias("with_twin"),
            count_if(col("body") == col("twin_body")).alias("same_body"),
        )
        .withColumn("same_share", try_divide("same_body", "with_twin"))
    )


def recrawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each page fetched at multiple times is stale by the end of the log.

    Changes are modelled as a Poisson process. Several changes between two fetches are observed as one, so the
    rate is bias-corrected following Cho and Garcia-Molina (2003). Recrawl the highest ``stale_probability`` first.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    digests = with_url_key(fetches.filter(is_success() & isnotnull("html"))).select(
        "url_key", *FETCH_ORDER, _body_digest()
    )
    num_intervals = col("versions") - 1
    estimated_changes = num_intervals * log(
        (num_intervals + 0.5) / (num_intervals - col("changes") + 0.5)
    )
    return (
        count_changes(digests.distinct(), "url_key", FETCH_ORDER, {"changes": "body"})
        .filter(col("last_at") > col("first_at"))
        .select(
            "url_key",
            days_between("last_at", fetches.select(F.max("fetched_at")).scalar()).alias(
                "age_days"
            ),
            (estimated_changes / days_between("first_at", "last_at")).alias(
                "changes_per_day"
            ),
        )
        .withColumn(
            "stale_probability", -expm1(-col("changes_per_day") * col("age_days"))
        )
    )


def peak_concurrency(
    spark: SparkSession,
    data_dir: str,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    max_per_host: int = MAX_REQUESTS_PER_HOST,
) -> DataFrame:
    """Check crawler politeness by comparing the peak number of concurrent downloads with the concurrency limits.

    Returns one row per host, plus an overall row with a null host. Only fetches with a positive ``elapsed_ms`` count.
    """
    ended_at = timestamp_micros(
        unix_micros("fetched_at") + col("elapsed_ms").cast("bigint") * 1000
    )
    downloads = (
        read_table(spark, data_dir, "page_fetches")
        .select("fetch_id", "host", "fetched_at", "elapsed_ms")
        .distinct()
        .filter(col("elapsed_ms") > 0)
        .select(
            explode(array("host", lit(None))).alias("host"),
            "fetched_at",
            ended_at.alias("ended_at"),
        )
    )
    concurrency_limit = when(isnull("host"), max_concurrent).otherwise(max_per_host)
    return compute_peak_overlap(downloads, "host", "fetched_at", "ended_at").withColumn(
        "over_cap", col("peak") > concurrency_limit
    )


def _body_digest() -> Column:
    """Return the SHA-256 digest of the page body, so bodies can be compared without shuffling them."""
    return unhex(sha2("html", 256)).alias("body")


def compute_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return each key's ``peak`` number of overlapping intervals, and ``peak_at``, when it was first reached.

    Intervals are half-open: ``[start, end)``. A time segment's local peak does not depend on how many intervals
    were open when it began. This allows hierarchical aggregation by second, then by hour, then overall, so no
    window partition holds more than one second of a key's raw events.
    """
    segments = (
        intervals.select(
            key, stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "change")
        )
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"), F.sum("change").alias("peak"))
    )
    for bucket in (
        time_bucket_start("at", timedelta(seconds=1)),
        time_bucket_start("at", HOUR),
        lit(0),
    ):
        segments = _merge_segments(segments, key, bucket)
    return segments.select(key, "peak", col("at").alias("peak_at"))


def _merge_segments(segments: DataFrame, key: str, bucket: Column) -> DataFrame:
    """Merge segments per key and bucket into the net ``change``, the ``peak`` and its earliest timestamp ``at``."""
    preceding_window = (
        Window.partitionBy(key, "slot")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("slot", bucket)
        .withColumn(
            "peak", col("peak") + zeroifnull(F.sum("change").over(preceding_window))
        )
        .groupBy(key, "slot")
        .agg(
            F.max("peak").alias("peak"),
            min_by("at", struct(-col("peak"), "at")).alias("at"),
            F.sum("change").alias("change"),
        )
    )
