"""Data quality checks for scraped records, and ad change tracking across crawl runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_prepend,
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    desc,
    equal_null,
    exists,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    product,
    sha2,
    struct,
    when,
)

from adsift.functions.phones import phone_key, phone_keys, split_phone_text
from adsift.functions.text import category_key, is_blank
from adsift.functions.urls import url_key
from adsift.operators.numbering import top_n_per_group
from adsift.operators.records import (
    CONTACT_FIELDS,
    RECORD_ORDER,
    all_run_dates,
    get_latest_per_run,
)
from adsift.operators.versions import get_latest_per_key, build_version_history
from adsift.sources.storage import materialize, resolve_output_folder, publish_table
from adsift.sources.tables import read_table

__all__ = [
    "validate_ad_records",
    "review_sample",
    "ad_contact_history",
    "crawl_run_diff",
    "ad_survival",
    "category_summary",
]

# Validation failures that cause a record to be quarantined.
BLOCKING_PROBLEMS = ("bad_link", "no_phone")


def validate_ad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each record's failed checks. Write it to ``clean`` if it has a valid link and phone, else ``quarantine``."""
    checks = {
        "bad_link": isnull(url_key("link")),
        "no_name": is_blank("name"),
        "no_category": is_blank("category"),
        "no_phone": F.size(phone_keys("number")) == 0,
        "bad_piece": exists(
            split_phone_text("number"),
            lambda piece: ~is_blank(piece) & isnull(phone_key(piece)),
        ),
    }
    validated = materialize(
        read_table(spark, data_dir, "ad_records")
        .distinct()
        .withColumn(
            "problems",
            array_compact(
                array(*[when(failed, name) for name, failed in checks.items()])
            ),
        )
        .withColumn(
            "accepted", ~arrays_overlap("problems", lit(list(BLOCKING_PROBLEMS)))
        )
    )
    output = resolve_output_folder(spark, output_dir, "validate_ad_records")
    publish_table(
        validated.filter(col("accepted")).drop("problems", "accepted"), output / "clean"
    )
    publish_table(
        validated.filter(~col("accepted")).drop("accepted"), output / "quarantine"
    )
    return validated.select("record_id", "problems", "accepted")


def review_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Draw a stratified sample of ``size`` ads per crawl run and category for manual review, with sampling weights.

    Ads with the lowest SHA-256 of their link are selected, so the sample is deterministic and tracks ads across runs.
    """
    group_keys = ["run_date", "category_key"]
    records = read_table(spark, data_dir, "ad_records")
    ads = get_latest_per_run(records, *CONTACT_FIELDS)
    ads = ads.withColumn("category_key", category_key("category"))
    weights = ads.groupBy(group_keys).agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    sample = top_n_per_group(ads, group_keys, [sha2("link", 256)], size).join(
        weights, group_keys
    )
    return sample.select("record_id", *group_keys, "link", "name", "number", "weight")


def ad_contact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``history``, an SCD Type 2 table of each ad's name, category and number with validity periods."""
    records = read_table(spark, data_dir, "ad_records")
    records = records.select("link", *RECORD_ORDER, *CONTACT_FIELDS)
    history = build_version_history(
        get_latest_per_key(records, ["link", "scraped_at"], ["record_id"]),
        "link",
        "scraped_at",
        CONTACT_FIELDS,
    )
    return publish_table(
        history,
        resolve_output_folder(spark, output_dir, "ad_contact_history") / "history",
    )


def crawl_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ads ``added``, ``removed`` or ``changed`` in each crawl run, compared with the previous run."""
    records = read_table(spark, data_dir, "ad_records")
    snapshot = struct(
        array_position("runs", col("run_date")).alias("run_no"),
        struct(*CONTACT_FIELDS).alias("contact"),
    )
    # Deduplicating to one snapshot per link and run bounds each window partition by the number of runs.
    link_window = Window.partitionBy("link").orderBy("run_date")
    snapshots = (
        get_latest_per_run(records, *CONTACT_FIELDS)
        .withColumn("runs", all_run_dates(records))
        .select(
            "link",
            "run_date",
            snapshot.alias("now"),
            get("runs", snapshot.run_no.cast("int")).alias("next_run"),
        )
        .withColumns(
            {
                "before": lag("now").over(link_window),
                "next_seen": lead("run_date").over(link_window),
            }
        )
    )
    in_previous_run = equal_null("before.run_no", col("now.run_no") - 1)
    contact_changed = col("before.contact") != col("now.contact")
    number = col("now.contact.number")
    old_number = col("before.contact.number")
    null = lit(None)
    changes = [
        when(
            ~in_previous_run & (col("now.run_no") > 1),
            _build_change_struct("run_date", "added", null, number),
        ),
        when(
            in_previous_run & contact_changed,
            _build_change_struct("run_date", "changed", old_number, number),
        ),
        when(
            ~equal_null("next_run", "next_seen"),
            _build_change_struct("next_run", "removed", number, null),
        ),
    ]
    return snapshots.select(inline(array_compact(array(*changes))))


def _build_change_struct(
    run_date_col: str, change_kind: str, old_number: Column, new_number: Column
) -> Column:
    return struct(
        col(run_date_col).alias("run_date"),
        "link",
        lit(change_kind).alias("change_kind"),
        old_number.alias("old_number"),
        new_number.alias("new_number"),
    )


def ad_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per category, with ad lifetime measured in crawl runs.

    Ads that are still online in the last run are right-censored: they count as at risk, but not as ended.
    """
    records = read_table(spark, data_dir, "ad_records")
    ads = records.groupBy("link").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        max_by("category", struct(*RECORD_ORDER)).alias("category"),
    )
    lifetime = (
        array_position("runs", col("last_run"))
        - array_position("runs", col("first_run"))
        + 1
    )
    category_window = Window.partitionBy("category_key")
    return (
        ads.withColumn("runs", all_run_dates(records))
        .groupBy(
            category_key("category").alias("category_key"),
            lifetime.cast("int").alias("lifetime"),
        )
        .agg(
            count("*").alias("ads"),
            count_if(col("last_run") < array_max("runs")).alias("ended"),
        )
        .select(
            "category_key",
            "lifetime",
            F.sum("ads")
            .over(category_window.orderBy(desc("lifetime")))
            .alias("at_risk"),
            "ended",
        )
        .withColumn(
            "survival",
            product(1 - col("ended") / col("at_risk")).over(
                category_window.orderBy("lifetime")
            ),
        )
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, ads, ads with a phone and distinct phones by crawl run and category, with all subtotals."""
    records = read_table(spark, data_dir, "ad_records")
    records = records.select(
        "record_id", "run_date", "link", "category", "number"
    ).distinct()
    records = records.select(
        "run_date",
        category_key("category").alias("category_key"),
        "link",
        phone_keys("number").alias("phones"),
    )
    # Explode each record's link and phones into rows, so one aggregation deduplicates them at every level.
    # Four distinct counts under a cube would instead expand each row sixteen times.
    exploded = records.select(
        "run_date",
        "category_key",
        (F.size("phones") > 0).alias("has_phone"),
        posexplode(array_prepend("phones", col("link"))).alias("place", "thing"),
    ).withColumn("is_ad", col("place") == 0)
    levels = [["run_date", "category_key"], ["run_date"], ["category_key"], []]
    summary = (
        exploded.groupingSets(
            [[*level, "is_ad", "thing"] for level in levels],
            "run_date",
            "category_key",
            "is_ad",
            "thing",
        )
        .agg(count("*").alias("records"), bool_or("has_phone").alias("has_phone"))
        .groupBy("run_date", "category_key")
        .agg(
            F.sum(when(col("is_ad"), col("records"))).alias("records"),
            count_if("is_ad").alias("ads"),
            count_if(col("is_ad") & col("has_phone")).alias("ads_with_phone"),
            count_if(~col("is_ad")).alias("phones"),
        )
    )
    if records.isEmpty():
        # Grouping sets over empty input omit the grand total row.
        return spark.createDataFrame([(None, None, 0, 0, 0, 0)], summary.schema)
    return summary
