"""Render multi-party conversations from each participant's perspective using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shelfcast.operators.distribution import with_join_hint, with_range_slice
from shelfcast.runtime import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_KEY = ["conv_id", "first_turn"]
# Slice bounds come from a sample collected to the driver, so use a prefix instead of the full text.
SLICE_CHARACTERS = 32
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: long, end: long>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style message format: `opening`, a role line, the text, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers with a zero-width space to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = replace(
                text, lit(marker), lit(marker[0] + ZERO_WIDTH_SPACE + marker[1:])
            )
        return text

    def as_seen_by(self, participant: Column, message: Column) -> Column:
        """Render a message as `header`, `body`, `is_context` and `is_own` (from `participant`)."""
        is_own = coalesce(message.speaker == participant, lit(False))
        name = regexp_replace(
            coalesce(message.speaker, lit(UNKNOWN_SPEAKER)), r"\s", "_"
        )
        role = (
            when(is_own, "assistant")
            .when(message.speaker == SYSTEM, SYSTEM)
            .otherwise(concat(lit("user name="), self.defused(name)))
        )
        return struct(
            concat(lit(self.opening), role, lit("\n")).alias("header"),
            concat(self.defused(message.text), lit(self.closing + "\n")).alias("body"),
            message.is_context.alias("is_context"),
            is_own.alias("is_own"),
        )


def _loss_spans(segments: str) -> Column:
    """Return the character spans of non-context assistant bodies, minus the trailing newline."""

    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc.n_characters + length(segment.header)
        end = start + length(segment.body)
        span = array(struct(start.alias("start"), (end - 1).alias("end")))
        is_target = segment.is_own & ~segment.is_context
        spans = when(is_target, concat(acc.spans, span)).otherwise(acc.spans)
        return struct(end.alias("n_characters"), spans.alias("spans"))

    initial = expr(f"named_struct('n_characters', 0L, 'spans', {EMPTY_SPANS_SQL})")
    return aggregate(segments, initial, add_segment, lambda acc: acc.spans)


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a zero-based `rank` within conversations of any length."""
    distinct = messages.distinct().withColumn(
        "opening", substring("text", 1, SLICE_CHARACTERS)
    )
    sliced = with_range_slice(distinct, ["conv_id", "turn", "speaker", "opening"])
    sliced = sliced.withColumn("run", struct("conv_id", "slice"))
    running_total = F.sum("count").over(
        Window.partitionBy("run.conv_id").orderBy("run.slice")
    )
    counts = sliced.groupBy("run").count()
    offsets = materialize(
        counts.select("run", (running_total - col("count")).alias("offset"))
    )
    local_rank = row_number().over(
        Window.partitionBy("run").orderBy("turn", "speaker", "text")
    )
    rank = (col("offset") + local_rank - 1).alias("rank")
    return sliced.join(with_join_hint(offsets), "run").select(*messages.columns, rank)


def _group_whole_conversations(messages: DataFrame) -> DataFrame:
    """Collect each conversation's `messages` into a single part, with one row per `participant`."""
    speakers = array_remove(array_compact(array_distinct("messages.speaker")), SYSTEM)
    message = expr("struct(turn, speaker, text, false AS is_context)")
    return (
        messages.withColumn("first_turn", lit(0).cast("long"))
        .groupBy(*PART_KEY)
        .agg(sort_array(collect_set(message)).alias("messages"))
        .withColumn("participant", explode_outer(speakers))
    )


def _split_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts with context, returning one row per part and `participant`."""
    ranked = _rank_messages(messages).withColumn(
        "part", expr(f"rank div {turns_per_part}")
    )
    conversations = ranked.groupBy(col("conv_id").alias("whole_id")).agg(
        F.max("part").alias("last_part"),
        array_remove(collect_set("speaker"), SYSTEM).alias("participants"),
    )
    conversations = materialize(conversations)
    join_cond = expr("conv_id <=> whole_id")
    last_visible_part = (
        f"IF(speaker <=> '{SYSTEM}', last_part, least(part + 1, last_part))"
    )
    message = expr("struct(turn, speaker, text, shown_in > part AS is_context)")
    return (
        ranked.join(with_join_hint(conversations.drop("participants")), join_cond)
        .withColumn("shown_in", expr(f"explode(sequence(part, {last_visible_part}))"))
        .withColumn("first_turn", col("shown_in") * turns_per_part)
        .groupBy(*PART_KEY)
        .agg(sort_array(collect_list(message)).alias("messages"))
        .join(conversations, join_cond)
        .select(
            *PART_KEY, "messages", explode_outer("participants").alias("participant")
        )
    )


def _build_participant_views(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Build one row per part and participant, skipping ranking for single-part conversations."""
    sizes = messages.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = with_join_hint(materialize(sizes.filter(col("count") > turns_per_part)))
    join_cond = expr("conv_id <=> long_id")
    parts = _split_conversations(
        messages.join(long_ids, join_cond, "left_semi"), turns_per_part
    )
    return _group_whole_conversations(
        messages.join(long_ids, join_cond, "left_anti")
    ).unionByName(parts)


def render_per_participant(
    conversations: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The input must have `conv_id`, `turn`, `text` and the column named by `speaker`. Every speaker
    except `system` is a participant, and appears as a named user in the other participants' views.
    Long conversations are split into parts of `turns_per_part` consecutive messages, regardless of
    turn numbering. Each part is rendered for every participant, even those with no messages in it.
    Later parts are prefixed with all earlier system messages and the previous part, as context
    that is excluded from the loss.

    Returns `conv_id`, `first_turn` (the number of messages in earlier parts), `participant`,
    `n_messages` (including context), `text`, `context_length` and `loss_spans`. Loss spans are the
    half-open character ranges to train on: the participant's own messages, including the closing
    marker. Concatenating a participant's texts after dropping the first `context_length` characters
    of each reconstructs their view of the full conversation.

    Messages are deduplicated and sorted by turn (nulls first), speaker and text. Null text is
    treated as empty, a null speaker is rendered as the user `unknown` and never as the assistant,
    and null IDs are grouped into one conversation. A conversation with no participants is rendered
    once, with a null `participant` and no spans. Other columns are ignored.
    """
    messages = conversations.select(
        "conv_id",
        col("turn").cast("long"),
        col(speaker).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    participant = col("participant")
    segments = transform(
        "messages", lambda message: template.as_seen_by(participant, message)
    )
    add_context_length = (
        "(n, s) -> n + IF(s.is_context, length(s.header) + length(s.body), 0)"
    )
    return (
        _build_participant_views(messages, turns_per_part)
        .withColumn("segments", segments)
        .select(
            *PART_KEY,
            "participant",
            size("segments").alias("n_messages"),
            expr(
                "array_join(transform(segments, s -> s.header || s.body), '') AS text"
            ),
            expr(f"aggregate(segments, 0L, {add_context_length}) AS context_length"),
            _loss_spans("segments").alias("loss_spans"),
        )
    )
