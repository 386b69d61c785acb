"""Approximate queries using compact, mergeable sketches, where an exact result would need a large shuffle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from adsift.functions.times import utc_week_start
from adsift.operators.bloom import build_bloom_filter, probe_bloom_filter
from adsift.operators.pages import with_url_key
from adsift.operators.records import all_run_dates, explode_phone_keys
from adsift.sources.storage import materialize, resolve_output_folder, publish_table
from adsift.sources.tables import read_table

__all__ = [
    "approx_distinct_urls",
    "approx_run_overlap",
    "approx_frequent_phones",
    "approx_fetch_quantiles",
    "approx_seen_filter",
]

# 2**14 registers or hashes give a standard error of about 0.8%.
_SKETCH_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative counts of distinct pages fetched per host, using HyperLogLog sketches.

    The weekly sketches are written to ``sketches`` and can be merged for any period or set of hosts.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    weekly_sketches = (
        with_url_key(fetches)
        .groupBy("host", utc_week_start("fetched_at").alias("week_start"))
        .agg(hll_sketch_agg("url_key", _SKETCH_LG_CONFIG_K).alias("sketch"))
    )
    weekly_sketches = publish_table(
        weekly_sketches,
        resolve_output_folder(spark, output_dir, "approx_distinct_urls") / "sketches",
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("host").orderBy("week_start")
    )
    return weekly_sketches.select(
        "host",
        "week_start",
        _estimate_distinct_count(col("sketch")).alias("urls_in_week"),
        _estimate_distinct_count(cumulative_sketch).alias("urls_to_date"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the phone union and intersection sizes for each pair of crawl runs, using one theta sketch per run."""
    records = read_table(spark, data_dir, "ad_records")
    mentions = explode_phone_keys(records)
    run_sketches = materialize(
        mentions.groupBy("run_date").agg(
            theta_sketch_agg("phone_key", _SKETCH_LG_CONFIG_K).alias("sketch")
        )
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        run_sketches.toDF("run_a", "sketch_a")
        .withColumn("runs", all_run_dates(run_sketches))
        .withColumn("run_b", explode("runs"))
        .filter(col("run_a") < col("run_b"))
        .join(run_sketches.toDF("run_b", "sketch_b"), "run_b")
        .select(
            "run_a",
            "run_b",
            union_size.alias("phones_either"),
            least(intersection_size, union_size).alias("phones_both"),
        )
    )


def approx_frequent_phones(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find phones with more than ``min_share`` of all mentions, such as switchboard and placeholder numbers.

    The fixed-size frequent-items sketch has an error below ``min_share / 4``, so the result includes every phone
    above the threshold and none below half of it.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_phones = call_function(
        "approx_top_k",
        col("phone_key"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    records = read_table(spark, data_dir, "ad_records")
    return (
        explode_phone_keys(records)
        .agg(count("*").alias("total"), top_phones.alias("frequent"))
        .select("total", inline("frequent").alias("phone_key", "mentions"))
        .filter(col("mentions") >= 0.75 * min_share * col("total"))
        .drop("total")
    )


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each host's download times."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "elapsed_ms",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        read_table(spark, data_dir, "page_fetches")
        .select("fetch_id", "host", "elapsed_ms")
        .distinct()
        .filter(isnotnull("elapsed_ms"))
        .groupBy("host")
        .agg(
            count("*").alias("timed_fetches"),
            *[
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all stored URLs to ``seen_filter``, and check the queued URLs using only the filter."""
    fetches = read_table(spark, data_dir, "page_fetches")
    stored_keys = with_url_key(fetches).select("url_key")
    bloom_filter = publish_table(
        build_bloom_filter(stored_keys, "url_key"),
        resolve_output_folder(spark, output_dir, "approx_seen_filter") / "seen_filter",
    )
    requests = read_table(spark, data_dir, "crawl_requests")
    queued_keys = with_url_key(requests).select("url_key").distinct()
    return probe_bloom_filter(queued_keys, "url_key", bloom_filter)
