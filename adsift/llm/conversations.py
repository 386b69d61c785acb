"""Repair conversation structure with minimum-cost edits, using weighted CYK parsing.

A valid conversation is either empty or a sequence of user/assistant pairs, optionally preceded by one system message.
An *audit* is the edit script that makes it valid: K (keep), R (reassign role), D (delete) and I (insert).

The repair grammar is in Chomsky normal form. A nonterminal encodes the first and last role of a repaired span of
messages, and two spans combine if the role transition between them is allowed. A *cell* holds the minimum
(cost, audit) for each nonterminal over one span, closed under insertions at either end. Cells are filled bottom-up
by span length, over every split point. Audits with the same span and cost are never prefixes of each other, so
concatenating minimal sub-solutions gives the minimal solution.

A full chart takes cubic time in the number of messages. However, a repair can be split between any two messages, so
the result stays optimal if each chart is at most ``CHART_WIDTH`` wide and its top cell is a leaf of the next chart.
The Spark job is distributed the same way: messages are indexed by a parallel sort, each *segment* of messages is
parsed independently, and only the segments' cells are merged. A conversation's row therefore holds a few bytes per
message, like its audit, and never the message texts. The audit is expanded back into messages in chunks (the
``stretches`` column) no longer than a segment.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    format_string,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    replace,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adsift.llm.batches import (
    rows_to_batches,
    limit_arrow_batch_size,
    map_batches,
    to_python_strings,
    batches_to_rows,
)
from adsift.operators.numbering import with_row_index
from adsift.sources.storage import materialize

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3

# Allowed role transitions, by role initial.
NEXT_ROLE = {"s": "u", "u": "a", "a": "u"}

# The empty nonterminal represents a fully deleted span.
NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
ACCEPTING_NONTERMINALS = ("", "ua", "sa")
BINARY_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left in NONTERMINALS
    for right in NONTERMINALS
    if not left or not right or NEXT_ROLE[left[-1]] == right[0]
]

# Terminal for a message that must be deleted. Other terminals are role initials (x if unknown), uppercase if truncated.
FORCED_DELETE = "-"

CHART_WIDTH, SEGMENT_ROWS = 8, 512
_MAX_CACHED_CELLS = 20_000

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_EDIT_SEGMENT_TYPE = pa.struct(
    {"edits": pa.string(), "written_before": pa.int64(), "read_before": pa.int64()}
)
_REPAIR_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "stretches": pa.list_(_EDIT_SEGMENT_TYPE),
    }
)

ChartCell = dict[str, tuple[int, str]]
_INSERTION_CELL: ChartCell = {
    "uu": (EDIT_COSTS["I"], "I"),
    "aa": (EDIT_COSTS["I"], "I"),
}


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the conversations table and return the resulting messages with the edit applied to each."""
    return ConversationRepair(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).messages()


class ConversationRepair:
    """Detect faults and find the cheapest repair per conversation, given ``conv_id``, ``turn``, ``role``, ``text``.

    Messages are ordered by turn (nulls first), with ties broken by role, text prefix and then digest.
    Only the first applicable fault is counted per message: *blank*, *duplicate* (same role and text as an earlier
    message) or *truncated* (not ending in ``.``, ``!`` or ``?``). Blank and duplicate messages are always deleted.
    Ties between minimum-cost repairs are broken by the lexicographically smallest audit.

    A null role or text is treated as a single space. Rows with a null ``conv_id`` form one conversation, and repeated
    rows count as duplicates. Full texts are compared by SHA-256. Other columns are ignored, and empty input produces
    no rows.
    """

    def __init__(self, df: DataFrame):
        role, text = (
            make_valid_utf8(coalesce(name, lit(" "))).alias(name)
            for name in ("role", "text")
        )
        df = df.select(
            col("conv_id").cast("bigint"), col("turn").cast("bigint"), role, text
        )
        self._rows = df.withColumn("digest", _message_digest())
        self._numbered = _numbered(self._rows)
        self._parsed = materialize(
            _parse_conversations(_parse_segments(self._numbered))
        )

    def faults(self) -> DataFrame:
        """Return the ``COUNT_COLUMNS`` and the ``audit`` for each ``conv_id``.

        ``gaps`` counts the missing turn numbers between the first and last turn, and ``illegal`` counts the
        invalid role transitions between adjacent messages.
        """
        return self._parsed.select("conv_id", *COUNT_COLUMNS, "audit")

    def messages(self) -> DataFrame:
        """Return the repaired messages: ``conv_id``, 0-based ``position``, ``turn``, ``role``, ``text`` and ``edit``.

        Inserted messages have a null turn and empty text.
        """
        steps_df = _explode_repair_steps(self._parsed)
        texts_df = self._rows.select("digest", "text").dropDuplicates(["digest"])
        source_df = self._numbered.select(
            "row_no", "turn", col("role").alias("own_role"), "digest"
        )
        retained_df = steps_df.join(source_df, "row_no").join(texts_df, "digest")
        inserted_df = steps_df.where(col("edit") == "I").withColumn("text", lit(""))
        role = (
            when(col("edit") == "K", col("own_role"))
            .otherwise(col("role"))
            .alias("role")
        )
        return retained_df.unionByName(inserted_df, True).select(
            "conv_id", "position", "turn", role, "text", "edit"
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return ``faults`` plus ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

        A ``conv_id`` that is in ``expected_df`` but has no messages is reported as a valid, empty conversation.
        """
        combined_df = self.faults().unionByName(
            compute_transcript_digests(self.messages()), allowMissingColumns=True
        )
        if expected_df is not None:
            combined_df = combined_df.unionByName(
                expected_df.select(col("conv_id").cast("bigint")),
                allowMissingColumns=True,
            )
        return combined_df.groupBy("conv_id").agg(
            *[zeroifnull(F.max(name)).alias(name) for name in COUNT_COLUMNS],
            coalesce(F.max("audit"), lit("")).alias("audit"),
            coalesce(F.max("repaired_sha256"), sha2(lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )


class ParseChart(dict[str, ChartCell]):
    """Memoized CYK cells keyed by a span's terminals. Cells depend only on that key, so conversations share them."""

    def __missing__(self, terminal: str) -> ChartCell:
        cell = {"": (EDIT_COSTS["D"], "D")}
        if terminal != FORCED_DELETE:
            initial = terminal.lower()
            truncation_penalty = TRUNCATED_COST * terminal.isupper()
            cell |= dict.fromkeys(
                ("uu", "aa"), (EDIT_COSTS["R"] + truncation_penalty, "R")
            )
            if initial in NEXT_ROLE:
                cell[2 * initial] = EDIT_COSTS["K"] + truncation_penalty, "K"
        return self.setdefault(terminal, _apply_insertion_closure(cell))

    def parse(self, leaves: Sequence[str]) -> ChartCell:
        """Return the cell spanning all ``leaves``, each of which is a terminal or a span already in the chart."""
        while len(leaves) > 1:
            leaves = [self._fill(group) for group in batched(leaves, CHART_WIDTH)]
        cell = self[leaves[0]]
        if len(self) > _MAX_CACHED_CELLS:
            self.clear()
        return cell

    def _fill(self, leaves: Sequence[str]) -> str:
        span = "".join(leaves)
        offsets = list(accumulate(map(len, leaves), initial=0))
        if span in self:
            return span
        initial_size = len(self)
        for length in range(2, len(leaves) + 1):
            for first in range(len(leaves) - length + 1):
                start, *splits, end = offsets[first : first + length + 1]
                if span[start:end] not in self:
                    cell = {}
                    for split in splits:
                        _apply_binary_rules(
                            cell, self[span[start:split]], self[span[split:end]]
                        )
                    self[span[start:end]] = _apply_insertion_closure(cell)
        if len(span) > SEGMENT_ROWS:
            # Spans this long do not recur and their cells grow with their length, so evict all new cells but the top.
            top_cell = self[span]
            while len(self) > initial_size:
                self.popitem()
            self[span] = top_cell
        return span


def find_best_repair(cell: ChartCell) -> tuple[int, str]:
    """Return the minimum (cost, audit) that turns the cell's span into a valid conversation."""
    return min(
        cell[nonterminal]
        for nonterminal in ACCEPTING_NONTERMINALS
        if nonterminal in cell
    )


def _apply_binary_rules(cell: ChartCell, left: ChartCell, right: ChartCell) -> bool:
    """Update ``cell`` in place by applying the binary rules to two adjacent cells. Return whether it improved."""
    improved = False
    for parent, left_symbol, right_symbol in BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            candidate = (
                left[left_symbol][0] + right[right_symbol][0],
                left[left_symbol][1] + right[right_symbol][1],
            )
            if parent not in cell or candidate < cell[parent]:
                cell[parent], improved = candidate, True
    return improved


def _apply_insertion_closure(cell: ChartCell) -> ChartCell:
    """Apply insertions until a fixed point. They consume no input, so they derive nonterminals for the same span."""
    while _apply_binary_rules(cell, _INSERTION_CELL, cell) | _apply_binary_rules(
        cell, cell, _INSERTION_CELL
    ):
        pass
    return cell


def _message_digest() -> Column:
    dedup_key = concat(
        format_string("%d:%d:", "conv_id", F.length("role")), "role", "text"
    )
    return unhex(sha2(dedup_key, 256))


def _numbered(df: DataFrame) -> DataFrame:
    """Drop the text and add a global row index. The partition ID breaks ties between identical rows."""
    last_char = F.right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    annotated_df = df.withColumns(
        {
            "opening": F.left("text", lit(32)),
            "ending": last_char,
            "partition": spark_partition_id(),
        }
    )
    sort_columns = ["conv_id", "turn", "role", "opening", "digest", "partition"]
    return with_row_index(annotated_df.drop("text"), sort_columns, "row_no")


def _parse_segments(indexed_df: DataFrame) -> DataFrame:
    """Return the ``terminals``, their ``cell`` and the inputs to the fault counts for each conversation segment."""
    initial = F.left("role", lit(1))
    initial = when(initial.isin(*NEXT_ROLE), initial).otherwise("x").alias("initial")
    messages_df = indexed_df.select(
        "conv_id",
        "row_no",
        "turn",
        struct("row_no", initial, "ending").alias("message"),
    )
    # Union in a marker row for each message's first occurrence. A join would skew by sending all copies to one task.
    first_occurrences_df = (
        indexed_df.groupBy("conv_id", "digest")
        .agg(F.min("row_no").alias("row_no"))
        .drop("digest")
    )
    segments_df = (
        messages_df.unionByName(first_occurrences_df, allowMissingColumns=True)
        .groupBy("conv_id", call_function("div", col("row_no"), lit(SEGMENT_ROWS)))
        .agg(
            F.min("row_no").alias("first_row"),
            sort_array(collect_list("message")).alias("messages"),
            collect_list(when(isnull("message"), col("row_no"))).alias("originals"),
            collect_set("turn").alias("turns"),
        )
    )

    def to_terminal(message: Column) -> Column:
        return (
            when(
                (message.ending == "") | ~array_contains("originals", message.row_no),
                FORCED_DELETE,
            )
            .when(message.ending.isin(".", "!", "?"), message.initial)
            .otherwise(translate(message.initial, "suax", "SUAX"))
        )

    boundary_turns = array_distinct(
        array_compact(array(array_min("turns"), array_max("turns")))
    )
    segments_df = segments_df.select(
        "conv_id",
        "first_row",
        array_join("messages.initial", "").alias("initials"),
        array_join(transform("messages", to_terminal), "").alias("terminals"),
        size(F.filter("messages.ending", lambda ending: ending == "")).alias("blank"),
        # Only a segment's first and last turn can also appear in another segment.
        boundary_turns.alias("outer_turns"),
        (size("turns") - size(boundary_turns)).alias("inner_turns"),
    )
    return segments_df.withColumn(
        "cell", map_batches(_compute_segment_cells, "terminals", "string")
    )


def _compute_segment_cells(terminals: pa.Array) -> pa.Array:
    chart = ParseChart()
    encoded = terminals.dictionary_encode()
    cells = [
        json.dumps(chart.parse(segment))
        for segment in to_python_strings(encoded.dictionary)
    ]
    return pa.array(cells, pa.string()).take(encoded.indices)


def _parse_conversations(segments_df: DataFrame) -> DataFrame:
    conversations_df = segments_df.groupBy("conv_id").agg(
        sort_array(
            collect_list(struct("first_row", "initials", "terminals", "cell"))
        ).alias("segments"),
        F.sum("blank").alias("blank"),
        F.sum("inner_turns").alias("inner_turns"),
        array_distinct(flatten(collect_list("outer_turns"))).alias("outer_turns"),
    )
    initials = array_join("segments.initials", "")
    terminals = array_join("segments.terminals", "")
    turn_range = (
        array_max("outer_turns").cast("decimal(20, 0)") - array_min("outer_turns") + 1
    )
    illegal_pattern = "|".join(
        [
            *(f"{role}(?=[^{next_role}])" for role, next_role in NEXT_ROLE.items()),
            "x(?=.)",
        ]
    )
    repair = map_batches(
        _find_best_repairs,
        "segments",
        from_arrow_schema(pa.schema(_REPAIR_TYPE)).simpleString(),
    )
    return conversations_df.withColumn("repair", repair).select(
        "conv_id",
        col("segments")[0].first_row.alias("first_row"),
        zeroifnull(turn_range - col("inner_turns") - size("outer_turns"))
        .try_cast("bigint")
        .alias("gaps"),
        "blank",
        (regexp_count(terminals, lit(FORCED_DELETE)) - col("blank")).alias("duplicate"),
        regexp_count(terminals, lit("[A-Z]")).cast("bigint").alias("truncated"),
        regexp_count(initials, lit(illegal_pattern)).cast("bigint").alias("illegal"),
        "repair.*",
    )


def _find_best_repairs(conversations: pa.ListArray) -> pa.Array:
    chart = ParseChart()
    segments = conversations.flatten()
    repairs = []
    parsed_segments = zip(
        to_python_strings(segments.field("terminals")),
        to_python_strings(segments.field("cell")),
    )
    for n_segments in conversations.value_lengths().to_pylist():
        leaves = [next(parsed_segments) for _ in range(n_segments)]
        for terminals, cell_json in leaves:
            if terminals not in chart:
                chart[terminals] = {
                    nonterminal: tuple(best)
                    for nonterminal, best in json.loads(cell_json).items()
                }
        cost, audit = find_best_repair(
            chart.parse([terminals for terminals, _ in leaves])
        )
        repairs.append((cost, audit, list(_stretches(audit))))
    return pa.array(repairs, _REPAIR_TYPE)


def _stretches(audit: str) -> Iterator[tuple[str, int, int]]:
    """Split an audit into chunks of at most ``SEGMENT_ROWS`` edits, each with its output and input message offsets."""
    output_offset = input_offset = 0
    for start in range(0, len(audit), SEGMENT_ROWS):
        edits = audit[start : start + SEGMENT_ROWS]
        yield edits, output_offset, input_offset
        output_offset += len(edits) - edits.count("D")
        input_offset += len(edits) - edits.count("I")


def _explode_repair_steps(parsed_df: DataFrame) -> DataFrame:
    """Return one row per repaired message with its ``position``, ``edit``, ``role`` and source ``row_no``."""

    def index_edits(skip: str, select: str) -> Column:
        edits = F.split(replace("edits", lit(skip)), "")
        indexed_edits = transform(
            edits, lambda edit, i: struct(i.alias("place"), edit.alias("edit"))
        )
        return F.filter(indexed_edits, lambda step: step.edit.isin(*select))

    # Put insertions last: they have no source row, so they line up with the null padding from arrays_zip.
    output_edits = concat(
        index_edits(skip="D", select="KR"), index_edits(skip="D", select="I")
    ).alias("written")
    with_length_df = parsed_df.withColumn(
        "length", F.length(replace("audit", lit("D")))
    )
    chunks_df = with_length_df.select(
        "conv_id", "first_row", "length", inline("stretches")
    )
    edit_arrays_df = chunks_df.select(
        "*", output_edits, index_edits(skip="I", select="KR").alias("read")
    )
    steps_df = edit_arrays_df.select(
        *chunks_df.columns, inline(arrays_zip("written", "read"))
    )
    position = col("written_before") + col("written.place")
    return steps_df.select(
        "conv_id",
        position.alias("position"),
        "written.edit",
        when((col("length") - position) % 2 == 1, "assistant")
        .otherwise("user")
        .alias("role"),
        (col("first_row") + col("read_before") + col("read.place")).alias("row_no"),
    )


def compute_transcript_digests(messages_df: DataFrame) -> DataFrame:
    """Return the SHA-256 of each conversation's ``role:text`` lines. Hashing is sequential, so lines are streamed."""
    schema = pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()})

    def hash_transcripts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, line in conv_rows:
                digest.update(line)
            yield conv_id, digest.hexdigest()

    limit_arrow_batch_size(messages_df.sparkSession)
    line = concat(
        when(col("position") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    ).cast("binary")
    lines_df = (
        messages_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", line)
    )
    return lines_df.mapInArrow(
        lambda batches: rows_to_batches(
            hash_transcripts(batches_to_rows(batches)), schema
        ),
        "conv_id bigint, repaired_sha256 string",
    )
