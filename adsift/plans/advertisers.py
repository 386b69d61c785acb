"""Advertiser analytics: phone directory, rankings, cohorts and phone number clusters.

Phone numbers are skewed: one switchboard number can appear in a large share of all records. Every job therefore
pre-aggregates before shuffling by phone, and none collects all of a phone's records in one partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from adsift.functions.phones import phone_keys
from adsift.functions.text import (
    category_key,
    normalize_nfc,
    null_if_empty,
    trim_whitespace,
)
from adsift.operators.graphs import connected_components
from adsift.operators.joins import lookup_join
from adsift.operators.numbering import top_n_per_group
from adsift.operators.records import (
    CONTACT_FIELDS,
    all_run_dates,
    explode_phone_keys,
    get_latest_per_link,
)
from adsift.sources.storage import materialize, resolve_output_folder, publish_table
from adsift.sources.tables import read_table

__all__ = [
    "phone_directory",
    "top_advertisers",
    "phone_cohorts",
    "advertiser_clusters",
    "similar_advertiser_names",
]


def phone_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``directory`` table: one row per phone, with its most frequent name and category and its ad count.

    Only the latest record of each ad is used. Frequency ties are broken by taking the smallest value.
    """
    records = read_table(spark, data_dir, "ad_records")
    ads = get_latest_per_link(records, *CONTACT_FIELDS)
    ads = ads.withColumns(
        {field: null_if_empty(trim_whitespace(field)) for field in ("name", "category")}
    )
    value_counts = (
        explode_phone_keys(ads)
        .unpivot(["phone_key", "scraped_at"], ["name", "category"], "field", "value")
        .groupBy("phone_key", "field", "value")
        .agg(count("*").alias("ads"), F.max("scraped_at").alias("last_seen_at"))
    )

    def has_value(field: str) -> Column:
        return (col("field") == field) & isnotnull("value")

    def most_frequent(field: str) -> Column:
        return min_by(
            "value", when(has_value(field), struct(-col("ads"), "value"))
        ).alias(field)

    directory = value_counts.groupBy("phone_key").agg(
        most_frequent("name"),
        most_frequent("category"),
        F.sum(when(col("field") == "name", col("ads"))).alias("ads"),
        count_if(has_value("name")).alias("name_count"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return publish_table(
        directory,
        resolve_output_folder(spark, output_dir, "phone_directory") / "directory",
    )


def top_advertisers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the phones with the most ads in each crawl run and category."""
    group_cols = ["run_date", "category_key"]
    records = read_table(spark, data_dir, "ad_records")
    records = records.withColumn("category_key", category_key("category"))
    ad_counts = (
        explode_phone_keys(records)
        .groupBy(*group_cols, "phone_key")
        .agg(count_distinct("link").alias("ads"))
    )
    return top_n_per_group(
        ad_counts, group_cols, [desc("ads"), asc("phone_key")], top
    ).select(*group_cols, "place", "phone_key", "ads")


def phone_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phones into cohorts by their first crawl run and compute each cohort's retention in later runs."""
    records = read_table(spark, data_dir, "ad_records")
    cohorts = (
        explode_phone_keys(records)
        .groupBy("phone_key")
        .agg(collect_set("run_date").alias("active"))
        .select(
            array_min("active").alias("cohort_date"),
            explode("active").alias("run_date"),
        )
        .groupBy("cohort_date", "run_date")
        .count()
        .groupBy("cohort_date")
        .agg(
            map_from_entries(collect_list(struct("run_date", "count"))).alias("active")
        )
    )
    return (
        cohorts.withColumn("runs", all_run_dates(records))
        .withColumn("run_date", explode("runs"))
        .filter(col("run_date") >= col("cohort_date"))
        .select(
            "cohort_date",
            "run_date",
            try_element_at("active", "cohort_date").alias("cohort_phones"),
            zeroifnull(try_element_at("active", "run_date")).alias("active_phones"),
        )
        .withColumn("retention", col("active_phones") / col("cohort_phones"))
    )


def advertiser_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phones into advertisers, defined as the connected components of phones that share an ad."""
    records = read_table(spark, data_dir, "ad_records")
    records = records.withColumn("phones", phone_keys("number"))
    # Link each record's phones to its smallest one (a star graph) to connect them without generating all pairs.
    edges = materialize(
        records.select(
            explode("phones").alias("source"), array_min("phones").alias("target")
        ).distinct()
    )
    components = connected_components(edges).toDF("phone_key", "cluster_key")

    def with_cluster_key(df: DataFrame) -> DataFrame:
        labeled = lookup_join(df.distinct(), components, "phone_key")
        return labeled.withColumn("cluster_key", coalesce("cluster_key", "phone_key"))

    phones = with_cluster_key(edges.select(col("source").alias("phone_key")))
    ads = with_cluster_key(
        records.select(array_min("phones").alias("phone_key"), "link").dropna()
    )
    cluster_sizes = materialize(
        phones.unionByName(ads, allowMissingColumns=True)
        .groupBy("cluster_key")
        .agg(
            count_if(isnull("link")).alias("cluster_phones"),
            count_distinct("link").alias("cluster_ads"),
        )
    )
    return lookup_join(phones, cluster_sizes, "cluster_key").select(
        "phone_key", *cluster_sizes.columns
    )


def similar_advertiser_names(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find all pairs of names at edit distance 1, with the number of phones they share.

    Names are matched globally and again within each phone. Counting the per-phone matches gives the number of
    shared phones without joining a frequent name to every phone it has appeared with.
    """
    global_scope = ""
    records = read_table(spark, data_dir, "ad_records")
    records = records.filter(isnotnull("name"))
    scopes = explode(array_append(phone_keys("number"), global_scope))
    names = (
        records.select("name", scopes.alias("scope"))
        .distinct()
        .withColumn("name", normalize_nfc(trim_whitespace("name")))
        .filter(length("name") >= min_length)
    )
    return (
        find_one_edit_pairs(names, "name", "scope")
        .groupBy(col("lesser").alias("name_a"), col("greater").alias("name_b"))
        .agg(count_if(col("scope") != global_scope).alias("shared_phones"))
    )


def find_one_edit_pairs(df: DataFrame, text_col: str, scope_col: str) -> DataFrame:
    """Return the distinct (``lesser``, ``greater``) pairs of strings at edit distance 1 within each scope.

    Each string is expanded into its single-character deletion variants. Two strings differ by a substitution if
    deleting the same position makes them equal, and by an insertion if one is a deletion variant of the other.
    The joins therefore produce only true matches, and the strings per join key are bounded by the alphabet size.
    Only hashes of the variants are shuffled, which keeps long strings cheap; pairs are then verified on the strings.
    """

    def hash_in_scope(value: Column) -> Column:
        return xxhash64(scope_col, value).alias("hash")

    texts = materialize(
        df.select(scope_col, text_col)
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    positions = texts.withColumn("place", explode(sequence(lit(1), length(text_col))))
    # Force a sort-merge join: size estimates ignore the explode, so Spark would otherwise broadcast the variants.
    variants = positions.select(
        "id", "place", hash_in_scope(overlay(text_col, lit(""), "place", 1))
    ).hint("merge")
    variant_matches = variants.join(
        variants.withColumnRenamed("id", "other_id"), ["place", "hash"]
    )
    substitutions = variant_matches.filter(col("id") < col("other_id"))
    insertions = variants.join(
        texts.select(col("id").alias("other_id"), hash_in_scope(col(text_col))), "hash"
    )
    return (
        substitutions.unionByName(insertions)
        .select("id", "other_id")
        .distinct()
        .join(texts, "id")
        .join(texts.select("id", text_col).toDF("other_id", "other"), "other_id")
        .filter(levenshtein(text_col, "other", 1) == 1)
        .select(
            scope_col,
            least(text_col, "other").alias("lesser"),
            greatest(text_col, "other").alias("greater"),
        )
    )
