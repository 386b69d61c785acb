"""ML jobs: category imputation, dead ad prediction, advertiser matching and advertiser segmentation.

The supervised jobs score every row with a model that was not trained on its label. They save the model trained
on all labels as ``model``, for the ``score_*`` functions, and the held-out evaluation metrics as ``report``.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    get,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    log1p,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from adsift.functions.expressions import ColumnOrName, bind
from adsift.functions.phones import phone_keys
from adsift.functions.text import category_key, null_if_empty
from adsift.functions.urls import extract_host, extract_path_and_query
from adsift.operators.joins import lookup_join
from adsift.operators.numbering import with_row_index
from adsift.operators.pages import current_pages, with_url_key
from adsift.operators.records import (
    CONTACT_FIELDS,
    explode_phone_keys,
    get_latest_per_link,
)
from adsift.profiles import AD_BOARD, AD_FIELDS, SiteProfile
from adsift.sources.feeds import write_feed
from adsift.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    publish_table,
    publishing,
)
from adsift.sources.tables import read_table

__all__ = [
    "predict_category",
    "predict_dead_ads",
    "match_advertisers",
    "advertiser_segments",
]

DEAD_STATUSES = (404, 410)

NUM_FOLDS = 3

_K_MEANS_RESTARTS = 4


def predict_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each ad's advertiser category from its name and number, to impute missing categories."""
    output = resolve_output_folder(spark, output_dir, "predict_category")
    records = read_table(spark, data_dir, "ad_records")
    ads = materialize(
        get_latest_per_link(records, *CONTACT_FIELDS).select(
            "link",
            null_if_empty(category_key("category")).alias("label"),
            advertiser_features("name", "number").alias("clues"),
        )
    )
    predictions = materialize(
        predict_by_votes(
            ads, "link", publish_table(fit_voting_model(ads), output / "model")
        )
    )
    report = predictions.filter(isnotnull("label")).agg(
        count("*").alias("held_out_rows"),
        avg(equal_null("label", "predicted").cast("int")).alias("accuracy"),
    )
    write_feed(report, output / "report")
    return predictions.toDF("link", "known_category", "predicted_category")


def score_categories(ads: DataFrame, model_dir: str) -> DataFrame:
    """Score a later crawl's ads with a saved model, returning one ``predicted_category`` per ``link``."""
    unlabelled = ads.select(
        "link",
        lit(None).cast("string").alias("label"),
        advertiser_features("name", "number").alias("clues"),
    )
    predictions = predict_by_votes(
        unlabelled, "link", ads.sparkSession.read.parquet(model_dir)
    )
    return predictions.select("link", col("predicted").alias("predicted_category"))


def predict_dead_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Estimate the ``risk`` that an ad page is dead from its URL alone, to prioritize links likely to be live."""
    fetches = read_table(spark, data_dir, "page_fetches")
    ads = current_pages(fetches).filter(col("url_key").rlike(profile.ad_url_pattern))
    ads = ads.select(
        "url_key",
        col("status").isin(*DEAD_STATUSES).alias("label"),
        url_tokens("url_key").alias("tokens"),
    )
    # Skip standardization so that regularization shrinks rare tokens, such as small hosts, more than common ones.
    classifier = Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=2**14, binary=True
            ),
            LogisticRegression(
                family="binomial",
                regParam=0.002,
                standardization=False,
                maxIter=20,
                tol=1e-4,
            ),
        ]
    )
    scored, model = cross_fit(ads, classifier, col("url_key"))
    _save_model(
        scored, model, resolve_output_folder(spark, output_dir, "predict_dead_ads")
    )
    return scored.select(
        "url_key", col("label").alias("dead"), col("score").alias("risk")
    )


def score_urls(urls: DataFrame, model_dir: str) -> DataFrame:
    """Add ``url_key`` and ``risk`` to rows with a ``url``, using a saved model. Unfetched URLs can be scored."""
    tokenized = with_url_key(urls).withColumn("tokens", url_tokens("url_key"))
    return (
        with_score(tokenized, PipelineModel.load(model_dir))
        .drop("tokens")
        .withColumnRenamed("score", "risk")
    )


def match_advertisers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled ad pairs to predict whether they share an advertiser, and score all pairs."""
    pairs = read_table(spark, data_dir, "match_labels")
    records = read_table(spark, data_dir, "ad_records")
    pairs = _with_pair_features(pairs, records)
    pairs = pairs.select(
        "pair_id", col("same_advertiser").alias("label"), "links", "features"
    )
    classifier = Pipeline(
        stages=[
            LogisticRegression(family="binomial", regParam=0.01, maxIter=20, tol=1e-4)
        ]
    )
    # Assign folds by the pair of links, so a pair that was labelled twice cannot leak its label across folds.
    scored, model = cross_fit(pairs, classifier, col("links"))
    _save_model(
        scored, model, resolve_output_folder(spark, output_dir, "match_advertisers")
    )
    return scored.select(
        "pair_id",
        col("label").alias("same_advertiser"),
        col("score").alias("match_probability"),
    )


def score_pairs(pairs: DataFrame, records: DataFrame, model_dir: str) -> DataFrame:
    """Add ``match_probability`` to pairs of ``left_record_id`` and ``right_record_id``, using a saved model."""
    scored = with_score(
        _with_pair_features(pairs, records), PipelineModel.load(model_dir)
    )
    return scored.select(*pairs.columns, col("score").alias("match_probability"))


def _with_pair_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    paired_ids = pairs.select(
        explode(array("left_record_id", "right_record_id")).alias("record_id")
    ).distinct()
    ads = (
        records.select("record_id", *AD_FIELDS)
        .join(paired_ids, "record_id", "left_semi")
        .distinct()
    )
    ads = materialize(ads.select("record_id", normalized_ad()))
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, ads.toDF(f"{side}_record_id", side), f"{side}_record_id", "inner"
        )
    features = array_to_vector(pair_features(col("left"), col("right")))
    return pairs.withColumns(
        {"links": sort_array(array("left.link", "right.link")), "features": features}
    )


def _save_model(scored: DataFrame, model: Model | None, output: Folder) -> None:
    write_feed(evaluate_auc(scored), output / "report")
    if model is not None:
        with publishing(output / "model") as staging:
            model.save(str(staging))


def advertiser_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster phones with k-means on their log-scaled counts of ads, runs and names.

    Most phones share the same few counts, so only distinct points are clustered, weighted by number of phones.
    """
    count_columns = {"ads": "link", "runs": "run_date", "name_count": "name"}
    records = read_table(spark, data_dir, "ad_records")
    phones = materialize(
        explode_phone_keys(records)
        .groupBy("phone_key")
        .agg(
            *[
                count_distinct(source).alias(name)
                for name, source in count_columns.items()
            ]
        )
        .withColumn("counts", concat_ws(" ", *count_columns))
    )
    points = phones.groupBy("counts", *count_columns).agg(
        count("*").alias("weight"), array(*map(log1p, count_columns)).alias("point")
    )
    segmented = assign_k_means_segments(points, segments).select("counts", "segment")
    return lookup_join(phones, segmented, "counts").drop("counts")


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into lowercase words without punctuation. A null name yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(name, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def advertiser_features(name: ColumnOrName, number: ColumnOrName) -> Column:
    """Build the category features of an ad: the full name, its words, the phones, and the word and phone counts.

    Every ad has the constant feature ``any``, which acts as a prior when no other feature is in the model.
    """

    def build_features(ad: Column) -> Column:
        full_name = concat(lit("name "), array_join(ad.words, " "))
        sizes = concat_ws(" ", lit("sizes"), size(ad.words), size(ad.phones))
        words = transform(ad.words, lambda word: concat(lit("word "), word))
        phones = transform(ad.phones, lambda phone: concat(lit("phone "), phone))
        return array_distinct(
            concat(array(lit("any"), full_name, sizes), words, phones)
        )

    return bind(
        struct(tokenize_name(name).alias("words"), phone_keys(number).alias("phones")),
        build_features,
    )


def url_tokens(key: ColumnOrName) -> Column:
    """Tokenize a URL key into host, directories, query parameter names and bucketed numbers (a proxy for ad age)."""
    path_and_query = extract_path_and_query(key)
    names = regexp_extract_all(
        path_and_query, lit("/[^/?]*+(?=/)|(?<=[?&])[^?&=]*+="), 0
    )
    numbers = regexp_extract_all(path_and_query, lit("[0-9]{3,}"), 0)
    buckets = transform(
        numbers, lambda digits: rpad(substring(digits, 1, 2), length(digits), "0")
    )
    return array_distinct(concat(array(extract_host(key)), names, buckets))


def normalized_ad() -> Column:
    """Return a struct of an ad's link, name, category and number, normalized for ``pair_features``."""
    valid_phones = F.filter(phone_keys("number"), lambda key: ~key.rlike(r"^(.)\1*$"))
    trigrams = regexp_extract_all(
        array_join(tokenize_name("name"), " "), lit("(?=(...))"), 1
    )
    return struct(
        "link",
        tokenize_name("name").alias("words"),
        trigrams.alias("triples"),
        valid_phones.alias("phones"),
        null_if_empty(category_key("category")).alias("category"),
    )


def pair_features(left: Column, right: Column) -> Column:
    """Return an array of symmetric similarity features for two ads, each between 0 and 1."""

    def jaccard_similarity(field: str) -> Column:
        return try_divide(
            size(array_intersect(left[field], right[field])),
            size(array_union(left[field], right[field])),
        )

    def both_non_empty(field: str) -> Column:
        return least(size(left[field]), size(right[field])) > 0

    features = [
        left.link == right.link,
        both_non_empty("phones"),
        arrays_overlap(left.phones, right.phones),
        jaccard_similarity("phones"),
        both_non_empty("words"),
        get(left.words, 0) == get(right.words, 0),
        jaccard_similarity("words"),
        jaccard_similarity("triples"),
        left.category == right.category,
        left.category != right.category,
    ]
    return array(*[zeroifnull(feature.cast("double")) for feature in features])


def cross_fit(
    df: DataFrame, classifier: Estimator, fold_key: Column
) -> tuple[DataFrame, Model | None]:
    """Add ``score``, the out-of-fold probability that the boolean ``label`` is true; also return the full model.

    Rows are assigned to folds by a hash of ``fold_key``, and each fold is scored by a model trained on the others.
    The full model is trained on all labels. Unlabelled rows are scored too. Without training data, the score is 0.5.
    """
    df = materialize(df.withColumn("_fold", pmod(xxhash64(fold_key), lit(NUM_FOLDS))))
    training = df.filter(isnotnull("label")).withColumn(
        "label", col("label").cast("double")
    )
    labelled_folds = training.agg(collect_set("_fold")).first()[0]

    def fit_excluding_fold(fold: int) -> Model | None:
        if not set(labelled_folds) - {fold}:
            return None
        return classifier.fit(training.filter(col("_fold") != fold))

    *fold_models, full_model = _run_in_parallel(
        df.sparkSession, fit_excluding_fold, range(NUM_FOLDS + 1)
    )
    scored = [
        with_score(df.filter(col("_fold") == fold), model)
        for fold, model in enumerate(fold_models)
    ]
    return reduce(DataFrame.unionByName, scored).drop("_fold"), full_model


def with_score(df: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, a binary classifier's probability of the positive class."""
    if model is None:
        return df.withColumn("score", lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the labelled row count and ``auc``, the area under the ROC curve."""
    labelled = scored.filter(isnotnull("label")).select(
        "score", col("label").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return labelled.agg(
        count("*").alias("held_out_rows"),
        when(F.min("label") < F.max("label"), auc).alias("auc"),
    )


def fit_voting_model(df: DataFrame) -> DataFrame:
    """Fit a voting model by counting each string ``label`` per feature in ``clues``, an array of distinct features.

    The model is a table, so it scales to every phone and name in the training data.
    """
    counts = (
        df.filter(isnotnull("label"))
        .select(explode("clues").alias("clue"), "label")
        .groupBy("clue", "label")
        .count()
    )
    return counts.groupBy("clue").agg(
        collect_list(struct("count", "label")).alias("votes"),
        F.sum("count").alias("total"),
    )


def predict_by_votes(df: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Return ``key``, ``label`` and ``predicted`` for rows with features; discriminative features weigh more.

    A row with a ``label`` is assumed to be in the training data, so its own votes are subtracted. This gives
    the exact leave-one-out prediction.
    """
    leave_one_out_votes = transform(
        "votes",
        lambda vote: struct(
            (vote["count"] - equal_null(vote.label, "label").cast("int")).alias(
                "count"
            ),
            vote.label.alias("choice"),
        ),
    )
    votes = lookup_join(
        df.select(key, "label", explode("clues").alias("clue")), model, "clue"
    ).select(
        key,
        "label",
        (col("total") - isnotnull("label").cast("int")).alias("total"),
        inline_outer(leave_one_out_votes),
    )
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    weight = F.pow(col("count") / (col("total") + 1), 3).cast("decimal(20, 18)")
    return (
        votes.groupBy(key, "label", "choice")
        .agg(F.sum(when(col("count") > 0, weight)).alias("weight"))
        .groupBy(key, "label")
        .agg(
            max_by(
                "choice", when(isnotnull("weight"), struct("weight", "choice"))
            ).alias("predicted")
        )
    )


def assign_k_means_segments(points: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` to distinct rows of ``point`` (an array) and ``weight``, using the best k-means restart."""
    points = materialize(points)
    if points.count() <= num_segments:
        return with_row_index(points, ["point"], "segment").withColumn(
            "segment", col("segment").cast("int")
        )
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> tuple[int, float, int, Model]:
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=1e-9,
            weightCol="weight",
        )
        model = k_means.setPredictionCol("segment").fit(vectors)
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
            seed,
            model,
        )

    *_, best_model = min(
        _run_in_parallel(points.sparkSession, fit, range(_K_MEANS_RESTARTS))
    )
    return best_model.transform(vectors).drop("features")


def _run_in_parallel(
    spark: SparkSession, function: Callable, arguments: Iterable
) -> list:
    """Map ``function`` over ``arguments`` in threads, as model fits spend much of their time between small jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
