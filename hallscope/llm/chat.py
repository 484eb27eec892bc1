"""Build training examples from multi-party dialogues, treating each participant in turn as the assistant.

Dialogues are rendered in ChatML using only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hallscope.llm.corpus import text_or_empty
from hallscope.operators.ranking import with_ranks
from hallscope.operators.skew import apply_by_group_size
from hallscope.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _escape_turn_markers(text: Column) -> Column:
    """Insert a space into each turn marker so that message content cannot inject a turn."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def _turn_struct() -> Column:
    """Pack a row into a struct that sorts in turn order."""
    speaker = when(col("speaker").rlike(r"\S"), col("speaker"))
    return struct(
        isnull("turn").alias("is_unnumbered"), "turn", speaker.alias("speaker"), "text"
    )


def _group_dialogues(turns: DataFrame, system: str) -> DataFrame:
    participants = array_distinct(
        F.filter("turns.speaker", lambda speaker: speaker != system)
    )
    return (
        turns.groupBy("dialogue")
        .agg(sort_array(collect_set("said")).alias("turns"))
        .select(
            "dialogue",
            lit(0).cast("bigint").alias("part"),
            "turns",
            explode_outer(participants).alias("me"),
        )
    )


def _group_dialogues_in_chunks(
    turns: DataFrame, system: str, max_turns: int
) -> DataFrame:
    speakers = turns.select("dialogue", col("said.speaker").alias("me"))
    participants = materialize(speakers.filter(col("me") != system).distinct())
    return (
        with_ranks(materialize(turns.distinct()), ["dialogue"], place=["said"])
        .groupBy("dialogue", floor((col("place") - 1) / max_turns).alias("part"))
        .agg(sort_array(collect_list("said")).alias("turns"))
        .join(participants, "dialogue", "left")
    )


def _build_message(turn: Column, system: str) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == col("me"), "assistant")
        .when(speaker == system, "system")
        .otherwise("user")
    )
    name = when(
        role == "user", regexp_replace(_escape_turn_markers(speaker), r"\s+", "_")
    )
    return struct(
        role.alias("role"),
        name.alias("name"),
        _escape_turn_markers(turn["text"]).alias("content"),
    )


def _format_message_header(message: Column) -> Column:
    return concat(
        lit(TURN_START),
        concat_ws(" name=", message["role"], message["name"]),
        lit("\n"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state["length"] + length(_format_message_header(message))
        end = start + length(message["content"]) + len(TURN_END)
        appended_spans = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", appended_spans).otherwise(
            state["spans"]
        )
        return struct((end + 1).alias("length"), spans.alias("spans"))

    state_type = (
        "STRUCT<length: BIGINT, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>"
    )
    return aggregate(
        messages, struct(lit(0), array()).cast(state_type), accumulate_spans
    )["spans"]


def render_dialogues_per_speaker(
    conversations: DataFrame,
    speaker: str = "role",
    system: str = "system",
    max_turns: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as assistant and the rest as named users.

    The input needs ``conv_id``, ``turn``, ``text`` and the ``speaker`` column; other columns are ignored. Each
    output row has ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``messages``, the ChatML ``text``,
    ``turn_mask``, ``loss_spans`` (half-open code point ranges covering assistant content and end markers) and
    ``n_loss_chars`` (their total length). Dialogues longer than ``max_turns`` are split into consecutive parts
    of up to that many turns, numbered from 0, so that no task has to hold an entire dialogue. Concatenating
    the parts' texts reproduces the full dialogue.

    The ``system`` speaker keeps its role and is never used as a perspective. A null or blank speaker
    becomes an unnamed user. A dialogue with no participants is emitted once, with a null perspective
    and no spans. Null text is treated as empty, and text is never truncated. Ties on turn number are
    broken by speaker and text, null turn numbers sort last, and identical rows are deduplicated. Rows
    with a null ``conv_id`` form a single dialogue. Empty input produces empty output.
    """
    input_df = conversations.select(
        "conv_id", "turn", col(speaker).cast("string").alias("speaker"), text_or_empty()
    )
    perspectives = apply_by_group_size(
        input_df.select(
            struct("conv_id").alias("dialogue"), _turn_struct().alias("said")
        ),
        ["dialogue"],
        ordinary=lambda turns: _group_dialogues(turns, system),
        oversized=lambda turns: _group_dialogues_in_chunks(turns, system, max_turns),
        max_rows=max_turns,
    )
    rendered = transform(
        "messages",
        lambda message: concat(
            _format_message_header(message), message["content"], lit(f"{TURN_END}\n")
        ),
    )
    n_loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        perspectives.withColumn(
            "messages", transform("turns", lambda turn: _build_message(turn, system))
        )
        .select(
            "dialogue.conv_id",
            col("me").alias("perspective"),
            "part",
            size("messages").cast("bigint").alias("n_turns"),
            "messages",
            array_join(rendered, "").alias("text"),
            transform("messages", lambda message: message["role"] == "assistant").alias(
                "turn_mask"
            ),
            _compute_loss_spans(col("messages")).alias("loss_spans"),
        )
        .withColumn("n_loss_chars", n_loss_chars)
    )
