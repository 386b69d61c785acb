"""Selector maintenance jobs: detect page templates that the selectors miss and learn replacement selectors."""

import re
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adsift.functions.expressions import ColumnOrName
from adsift.functions.markup import (
    MemoDict,
    Nesting,
    ParsedPage,
    attributes_of,
    class_tokens,
    make_page_parser,
    parse_bodies,
)
from adsift.functions.selectors import SelectorStep
from adsift.functions.text import trim_whitespace
from adsift.functions.times import to_micros, micros_between
from adsift.functions.urls import extract_host
from adsift.operators.chains import find_tree_roots
from adsift.operators.joins import lookup_join, thin_to_keys
from adsift.operators.numbering import top_n_per_group
from adsift.operators.pages import (
    FETCH_ORDER,
    current_pages,
    extract_columns,
    prepare_for_parsing,
    with_url_key,
)
from adsift.operators.versions import get_latest_per_key
from adsift.plans.extraction import read_successful_fetches
from adsift.profiles import AD_BOARD, SiteProfile
from adsift.sources.storage import materialize, resolve_output_folder, publish_table
from adsift.sources.tables import read_table

__all__ = ["cluster_page_layouts", "learn_replacement_selectors"]

STEPS_SCHEMA = "array<struct<tag: string, class_token: string, attr_name: string, attr_value: string>>"

# Like classes, these attributes are usually template-specific rather than page-specific.
_TEMPLATE_ATTRIBUTES = ("id", "itemprop", "role", "style")
_DIGITS = re.compile(r"\d+")

# Sets that share an item are salted into tiles of about this size, so that frequent items do not skew the self-join.
TILE_SETS = 256

_FLOAT_TOLERANCE = 1e-9

# UDF output can be much larger than the input pages, so it is yielded in chunks of about this many items.
_ITEMS_PER_CHUNK = 5_000


def cluster_page_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = 0.75,
    profile: SiteProfile = AD_BOARD,
) -> DataFrame:
    """Cluster the current pages by HTML structure to find templates that the selectors miss.

    Returns one row per successfully fetched page with markup. A layout is ``covered`` if any selector
    matches at least half of its pages. The ``layouts`` table holds each layout's page count, an example
    page, and the match rate of each selector.
    """
    selectors = {**profile.fields, "ad_link": profile.ad_links}
    fetches = read_table(spark, data_dir, "page_fetches")
    fetches = prepare_for_parsing(fetches)
    match_flags = [isnotnull(name).alias(name) for name in selectors]
    pages = current_pages(
        extract_columns(fetches, first=selectors),
        layout_signature("html").alias("items"),
        *match_flags,
    )
    pages = materialize(
        pages.where(size("items") > 0).withColumn("node", md5(to_json("items")))
    )

    # Group pages by layout signature so that only the few distinct signatures need clustering.
    agg_exprs = [count("*").alias("weight"), F.min("url_key").alias("example_key")]
    signatures = materialize(
        pages.groupBy("node", "items").agg(
            *agg_exprs, *[count_if(name).alias(name) for name in selectors]
        )
    )
    clusters = materialize(
        cluster_sets(signatures, min_similarity).toDF("node", "layout_id")
    )
    match_rates = {f"{name}_share": F.sum(name) / F.sum("weight") for name in selectors}
    layouts = (
        signatures.join(clusters, "node")
        .groupBy("layout_id")
        .agg(
            F.sum("weight").alias("layout_pages"),
            (array_max(array(*match_rates.values())) >= 0.5).alias("covered"),
            max_by("example_key", struct("weight", "node")).alias("example_key"),
            *[rate.alias(name) for name, rate in match_rates.items()],
        )
    )
    layouts = publish_table(
        layouts,
        resolve_output_folder(spark, output_dir, "cluster_page_layouts") / "layouts",
    )
    page_clusters = lookup_join(pages.select("url_key", "node"), clusters, "node")
    return lookup_join(page_clusters, layouts, "layout_id").select(
        "url_key", "layout_id", "layout_pages", "covered"
    )


def learn_replacement_selectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confirmations: int = 2,
    min_agreement: float = 0.4,
    recent_days: int = 7,
) -> DataFrame:
    """Learn replacements for broken selectors per host and field, and write them to the ``selectors`` table.

    A page confirms a candidate if the candidate extracts a value previously scraped from the same ad, either
    in the ad records or from an older fetch. Hosts share templates, so confirmations are pooled across hosts:
    ``agreement`` is the fraction of checkable pages that confirm the candidate. Each host gets the trusted
    candidate that repairs the most of its pages. ``steps`` uses the format that ``extract_by_selectors`` expects.

    A candidate replaces the current selector only if it repairs more pages (``recent_repaired``) than the current
    selector still matches (``recent_working``), among those fetched within ``recent_days`` of the host's latest
    fetch. Otherwise it only fits a minority variant of a working layout and is written to the ``variants`` table.
    """
    fields = list(AD_BOARD.fields)
    fetches = read_successful_fetches(spark, data_dir).where(
        col("url").rlike(AD_BOARD.ad_url_pattern)
    )
    null_fields = array_compact(array(*[when(isnull(name), name) for name in fields]))
    ads = extract_columns(with_url_key(fetches), first=AD_BOARD.fields)
    ads = materialize(
        ads.select("url_key", *FETCH_ORDER, *fields, null_fields.alias("lost_fields"))
    )
    latest_ads = get_latest_per_key(ads, ["url_key"], FETCH_ORDER).withColumn(
        "host", extract_host("url_key")
    )
    last_fetches = ads.groupBy(extract_host("url_key").alias("host")).agg(
        F.max("fetched_at").alias("last_at")
    )
    is_recent = micros_between("fetched_at", "last_at") <= to_micros(
        timedelta(days=recent_days)
    )
    latest_ads = materialize(
        lookup_join(latest_ads, last_fetches, "host").withColumn("is_recent", is_recent)
    )
    incomplete_ads = latest_ads.where(size("lost_fields") > 0).select(
        "fetch_id", "url_key", "is_recent", "lost_fields"
    )
    field_candidates = _with_candidate_selectors(
        materialize(incomplete_ads), fetches
    ).withColumn("field_name", explode("lost_fields"))
    trials = field_candidates.select(
        "url_key", "is_recent", "field_name", inline("candidates")
    )
    records = read_table(spark, data_dir, "ad_records")
    records = with_url_key(records, "link")
    known_values = (
        records.select("url_key", *fields)
        .unionByName(ads.select("url_key", *fields))
        .distinct()
        .transform(
            lookup_join, trials.select("url_key").distinct(), "url_key", "left_semi"
        )
        .unpivot("url_key", fields, "field_name", "text")
    )
    proposals = _select_best_rule_per_host(
        materialize(_aggregate_trials_per_host(trials, known_values)),
        min_confirmations,
        min_agreement,
    )
    recent_match_counts = [
        count_if(col("is_recent") & isnotnull(name)).alias(name) for name in fields
    ]
    host_stats = latest_ads.groupBy("host").agg(
        count("*").alias("ad_pages"), *recent_match_counts
    )
    host_stats = host_stats.unpivot(
        ["host", "ad_pages"], fields, "field_name", "recent_working"
    )
    proposals = proposals.join(host_stats, ["host", "field_name"]).select(
        "host",
        "field_name",
        steps_to_css("steps").alias("selector"),
        "steps",
        "ad_pages",
        "repaired_pages",
        "confirmed_pages",
        "agreement",
        "recent_repaired",
        "recent_working",
    )
    proposals = materialize(proposals)
    output_folder = resolve_output_folder(
        spark, output_dir, "learn_replacement_selectors"
    )
    publish_table(
        proposals.where(col("recent_repaired") <= col("recent_working")),
        output_folder / "variants",
    )
    return publish_table(
        proposals.where(col("recent_repaired") > col("recent_working")),
        output_folder / "selectors",
    )


def _with_candidate_selectors(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add a ``candidates`` column computed from each page's HTML, joined on ``fetch_id``.

    This runs as a separate pass so that outdated fetches are skipped and each task needs only one Python worker.
    """
    bodies = thin_to_keys(fetches.select("fetch_id", "html"), pages.select("fetch_id"))
    candidates = bodies.select(
        "fetch_id", candidate_selectors("html").alias("candidates")
    )
    return materialize(
        candidates.dropDuplicates(["fetch_id"]).hint("merge").join(pages, "fetch_id")
    )


def _select_best_rule_per_host(
    per_host: DataFrame, min_confirmations: int, min_agreement: float
) -> DataFrame:
    trusted_rules = (
        per_host.groupBy("rule")
        .agg(
            F.sum("confirmed_pages").alias("confirmations"),
            F.sum("checked_pages").alias("checks"),
        )
        .withColumn("agreement", try_divide("confirmations", "checks"))
        .where(
            (col("confirmations") >= min_confirmations)
            & (col("agreement") >= min_agreement)
        )
    )
    # Break ties in favour of more stable selectors: a class or attribute over a bare tag, then fewer steps.
    last_step = element_at("steps", -1)
    is_bare_tag = last_step.class_token.isNull() & last_step.attr_name.isNull()
    order_by = [
        desc(col("repaired_pages") * col("agreement")),
        is_bare_tag,
        size("steps"),
        col("rule"),
    ]
    return top_n_per_group(
        lookup_join(per_host, trusted_rules, "rule", "inner"),
        ["host", "field_name"],
        order_by,
        1,
    )


def _aggregate_trials_per_host(trials: DataFrame, known_values: DataFrame) -> DataFrame:
    """Per host and ``rule`` (field and steps), count pages where it extracts text, can be checked, and is confirmed."""

    def trim_and_drop_blank(df: DataFrame) -> DataFrame:
        return df.withColumn("text", trim_whitespace("text")).where(col("text") != "")

    join_keys = ["url_key", "field_name"]
    known_values = trim_and_drop_blank(known_values).distinct()
    return (
        trim_and_drop_blank(trials)
        .join(
            known_values.select(*join_keys, lit(True).alias("checked")).distinct(),
            join_keys,
            "left",
        )
        .join(
            known_values.withColumn("confirmed", lit(True)),
            [*join_keys, "text"],
            "left",
        )
        .groupBy(extract_host("url_key").alias("host"), "field_name", "steps")
        .agg(
            count("*").alias("repaired_pages"),
            count_if("is_recent").alias("recent_repaired"),
            count("checked").alias("checked_pages"),
            count("confirmed").alias("confirmed_pages"),
        )
        .withColumn("rule", to_json(struct("field_name", "steps")))
    )


def layout_signature(html: ColumnOrName) -> Column:
    """Return a page's distinct ``parent>child`` element pairs, sorted, ignoring text content and numeric values."""
    return _apply_page_udf(html, _make_layout_parser, "array<string>")


def candidate_selectors(html: ColumnOrName) -> Column:
    """Generate short selectors for each text on a page, as their ``steps`` and the first ``text`` they extract."""
    return _apply_page_udf(
        html, _candidates_reader, f"array<struct<steps: {STEPS_SCHEMA}, text: string>>"
    )


def steps_to_css(steps: ColumnOrName) -> Column:
    """Format selector steps as a CSS selector string."""

    def format_step(step: Column) -> Column:
        attribute = concat(
            lit("["), step.attr_name, lit('="'), step.attr_value, lit('"]')
        )
        return concat_ws("", step.tag, concat(lit("."), step.class_token), attribute)

    return array_join(transform(steps, format_step), " ")


def _apply_page_udf(
    html: ColumnOrName,
    parser_factory: Callable[[], Callable[[str], list]],
    return_type: str,
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            yield from _to_arrow_chunks(
                parse_bodies(bodies, parser_factory), arrow_type
            )

    return parse_pages.asNondeterministic()(html)


def _to_arrow_chunks(
    page_results: Iterator[list], arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    chunk, item_count = [], 0
    for items in page_results:
        chunk.append(items)
        if (item_count := item_count + len(items)) >= _ITEMS_PER_CHUNK:
            yield pa.array(chunk, arrow_type)
            chunk, item_count = [], 0
    if chunk:
        yield pa.array(chunk, arrow_type)


def _get_identifying_steps(name: str, markup: str) -> tuple[SelectorStep, ...]:
    """Return the class and attribute selector steps that distinguish an element from others with the same tag."""
    attributes = attributes_of(markup)
    class_steps = [
        SelectorStep(name, token) for token in sorted(set(class_tokens(attributes)))
    ]
    return (
        *class_steps,
        *(
            SelectorStep(name, None, key, attributes[key])
            for key in _TEMPLATE_ATTRIBUTES
            if key in attributes
        ),
    )


def _make_layout_parser() -> Callable[[str], list[str]]:
    parse = make_page_parser(_get_identifying_steps)
    edge_labels = MemoDict(
        lambda element: f"{_label(element.parent)}>{_label(element)}"
    )
    return lambda html: sorted(
        {edge_labels[element] for element in set(parse(html).nestings) if element.depth}
    )


def _candidates_reader() -> Callable[[str], list]:
    parse = make_page_parser(_get_identifying_steps)
    return lambda html: _find_candidate_selectors(parse(html))


def _label(element: Nesting) -> str:
    if not element.depth:
        return ""
    identifiers = [
        _DIGITS.sub("0", step.class_token or step.attr_value)
        for step in element.tag.mark
    ]
    return ".".join([element.tag.name, *identifiers])


def _find_candidate_selectors(
    page: ParsedPage,
) -> list[tuple[tuple[SelectorStep, ...], str]]:
    first_texts = {}
    nearest_identifiable_ancestor = {}
    for index, nesting in enumerate(page.nestings):
        if nesting.depth > 1:
            nearest_identifiable_ancestor[nesting] = (
                nesting.parent
                if nesting.parent.tag.mark
                else nearest_identifiable_ancestor.get(nesting.parent)
            )
        if (
            nesting.container.depth
            and nesting.container not in first_texts
            and (text := page.text(index))
        ):
            first_texts[nesting.container] = text
    candidates = set()
    text_by_selector = {}
    visited = set()
    for element, text in first_texts.items():
        for step in (SelectorStep(element.tag.name), *element.tag.mark):
            ancestor = nearest_identifiable_ancestor.get(element)
            candidates.update(
                [(step,)],
                (
                    []
                    if ancestor is None
                    else [(ancestor_step, step) for ancestor_step in ancestor.tag.mark]
                ),
            )
            text_by_selector.setdefault((step,), text)
            # Stop at the first ancestor already visited for this step: its own ancestors have a first match too.
            while ancestor is not None and (ancestor, step) not in visited:
                visited.add((ancestor, step))
                for ancestor_step in ancestor.tag.mark:
                    text_by_selector.setdefault((ancestor_step, step), text)
                ancestor = nearest_identifiable_ancestor.get(ancestor)
    return [
        (steps, text) for steps, text in text_by_selector.items() if steps in candidates
    ]


def cluster_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Cluster weighted sets (``node``, ``items``, ``weight``) by Jaccard similarity, returning each node's ``cluster``.

    Each set links to its most similar higher-weight set, and the roots of the resulting trees are the cluster
    IDs (quick shift, Vedaldi and Soatto 2008). Unlike connected components over all similar pairs, this cannot
    merge two frequent sets through a rare intermediate one.
    """
    most_similar = max_by("next", struct("similarity", "next")).alias("next")
    parent_edges = (
        find_similar_heavier_sets(sets, min_similarity)
        .groupBy("node")
        .agg(most_similar)
    )
    sets_with_roots = sets.join(find_tree_roots(parent_edges), "node", "left")
    return sets_with_roots.select("node", coalesce("root", "node").alias("cluster"))


def find_similar_heavier_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``node`` with every higher-weight node (``next``) whose ``similarity`` is at least ``min_similarity``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006): with items sorted by ascending frequency, similar
    sets must share an item in their prefixes. Only those sets are compared, with no false negatives. On equal
    weights, the greater node ranks higher.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The least similarity must be above 0 and at most 1, not {min_similarity}"
        )
    item_hashes = array_distinct(transform("items", lambda item: xxhash64(item)))
    set_items = sets.select(
        struct("weight", "node").alias("rank"), explode(item_hashes).alias("item")
    )
    items_with_counts = lookup_join(
        set_items, materialize(set_items.groupBy("item").count()), "item"
    )
    sorted_sets = items_with_counts.groupBy("rank").agg(
        sort_array(collect_list(struct("count", "item"))).alias("counted")
    )
    max_unshared_items = floor(
        size("counted") * (1 - min_similarity) + _FLOAT_TOLERANCE
    ).cast("int")
    prefix = inline(F.slice("counted", 1, max_unshared_items + 1))
    prefixes = sorted_sets.select("rank", col("counted.item").alias("items"), prefix)

    num_tiles = ceil(col("count") / TILE_SETS)
    salted_prefixes = prefixes.select(
        "item", pmod(xxhash64("rank"), num_tiles).alias("tile"), "rank", "items"
    )
    replicated_prefixes = prefixes.select(
        "item", explode(sequence(lit(0), num_tiles - 1)), "rank", "items"
    )
    pairs = salted_prefixes.join(
        replicated_prefixes.toDF("item", "tile", "heavier", "others"), ["item", "tile"]
    )
    common_items = array_intersect("items", "others")
    similarity = (
        size(common_items) / (size("items") + size("others") - size(common_items))
    ).alias("similarity")
    # Deduplicate pairs by keeping only the match on their rarest common item.
    pair_filter = (
        (col("rank") < col("heavier"))
        & (get(common_items, 0) == col("item"))
        & (similarity >= min_similarity)
    )
    return pairs.where(pair_filter).select(
        "rank.node", col("heavier.node").alias("next"), similarity
    )
