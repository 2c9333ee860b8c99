r"""Format conversations for training, with a loss mask, using only Spark expressions.

    <turn>user<text>Hello<next>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

Consecutive turns with the same role are merged under one header, separated by ``<next>``. A control string
inside a role or text is escaped with a backslash after its ``<``, even if it has backslashes there already.
Nothing else changes, so no text can inject a marker and ``parse_turns`` recovers the turns exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from marketlake.llm.expressions import bind, null_to_empty, prefix_sums, span
from marketlake.operators.joins import join_lookup
from marketlake.scratch import stored

OPEN = "<turn>"
BODY = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"

_CONTROL_SUFFIX_PATTERN = r"(\\*(?:/?turn|text|next)>)"
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    The result has ``conv_id``, ``part``, ``n_parts``, the formatted ``text`` and ``loss_spans``, the code
    point offsets of each text from the ``loss_roles``. Parts are numbered from 0 and hold at most
    ``turns_per_part`` rows, so a very long conversation is split into many examples across many tasks.

    Every row is a turn, including duplicates. Ties on turn number are broken by role and text, and null
    turn numbers sort last. A null role or text is treated as empty, and null ids form one conversation.
    The input is evaluated more than once.
    """
    content_cols = null_to_empty("role").alias("role"), null_to_empty("text").alias(
        "text"
    )
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", *content_cols)
    parts = _collect_turns(
        turns.select(struct("conv_id").alias("chat"), turn.alias("turn")),
        turns_per_part,
    )
    pieces = flatten(
        transform(
            _merge_consecutive_roles("turns"),
            lambda block: _add_markers(block, loss_roles),
        )
    )
    return parts.select(
        "chat.conv_id", "part", "n_parts", inline(array(bind(pieces, _render)))
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted text into an array of turns, each with its original ``role`` and ``text``."""

    def parse_block(sections: Column) -> Column:
        role = unescape(substr(sections[0], lit(len(OPEN) + 1))).alias("role")
        return transform(
            split(sections[1], NEXT),
            lambda body: struct(role, unescape(body).alias("text")),
        )

    blocks = F.filter(split(text, CLOSE), lambda block: block != "")
    return flatten(
        transform(blocks, lambda block: bind(split(block, BODY), parse_block))
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substring covered by each loss span of a formatted text."""
    return transform(
        loss_spans,
        lambda s: unescape(text.substr(s["start"] + 1, s["end"] - s["start"])),
    )


def escape(text: Column) -> Column:
    """Escape the control strings in a text so that they are not parsed as markers."""
    return regexp_replace(text, f"<{_CONTROL_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"<\\{_CONTROL_SUFFIX_PATTERN}", "<$1")


def compute_chat_digests(examples: DataFrame) -> DataFrame:
    """Parse formatted examples and return each conversation's counts and SHA-256 digests.

    Use these to validate an export against its source. A digest cannot be computed part by part, so each
    conversation must fit into a single value. Only multipart conversations are shuffled for reassembly.
    """
    lines = transform(
        parse_turns("text"),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    loss = array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
    parsed = struct("part", lines.alias("lines"), loss.alias("loss"))
    n_chars = length("text").cast("bigint")
    sorted_parts = sort_array(collect_list(parsed))
    multipart = (
        examples.filter(col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(sorted_parts, F.sum(n_chars))
    )
    single_part = examples.filter(col("n_parts") == 1).select(
        "conv_id", array(parsed), n_chars
    )
    chats = single_part.union(multipart).toDF("conv_id", "parts", "formatted_chars")
    lines = flatten("parts.lines")
    loss = array_join("parts.loss", "")
    return chats.select(
        "conv_id",
        F.size(lines).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss).cast("bigint").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _collect_turns(df: DataFrame, part_size: int) -> DataFrame:
    """Return one row per ``chat`` and ``part``, with ``n_parts`` and up to ``part_size`` ordered ``turns``."""
    part_counts = df.groupBy("chat").agg(ceil(count("*") / part_size).alias("n_parts"))
    long_chats = stored(part_counts.filter(col("n_parts") > 1))
    if long_chats.isEmpty():
        return _collect_single_part(df)
    short_chats = _collect_single_part(
        join_lookup(df, long_chats, ["chat"], "left_anti")
    )
    return short_chats.unionByName(
        _collect_multipart(join_lookup(df, long_chats, ["chat"]), part_size)
    )


def _collect_single_part(df: DataFrame) -> DataFrame:
    chats = df.groupBy("chat").agg(sort_array(collect_list("turn")).alias("turns"))
    return chats.withColumns(
        {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    )


def _collect_multipart(df: DataFrame, size: int) -> DataFrame:
    """Split chats into parts of up to ``size`` turns, numbering the turns in parallel by range partition.

    Duplicate turns are shuffled as one row with a count.
    """

    def count_preceding(order_col: str, *keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_col)) - col(
            "count"
        )

    turn_counts = df.groupBy("chat", "n_parts", "turn").count()
    ranged = stored(
        turn_counts.repartitionByRange("chat", "turn").withColumn(
            "range", spark_partition_id()
        )
    )
    range_counts = ranged.groupBy("chat", "range").agg(F.sum("count").alias("count"))
    offsets = range_counts.select(
        "chat", "range", count_preceding("range", "chat").alias("offset")
    )
    numbered = ranged.withColumn(
        "place", count_preceding("turn", "chat", "range")
    ).join(offsets, ["chat", "range"])

    start = col("offset") + col("place")
    part = col("part")
    end = start + col("count")
    exploded = numbered.withColumn(
        "part", explode(sequence(floor(start / size), floor((end - 1) / size)))
    )
    n_copies = (least(end, (part + 1) * size) - greatest(start, part * size)).cast(
        "int"
    )
    runs = sort_array(collect_list(struct("turn", n_copies.alias("copies"))))
    turns = flatten(
        transform(runs, lambda run: array_repeat(run["turn"], run["copies"]))
    )
    return exploded.groupBy("chat", "part", "n_parts").agg(turns.alias("turns"))


def _merge_consecutive_roles(turns: Column | str) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = concat(F.slice(blocks, 1, F.size(blocks) - 1), array(extended_block))
        return when(last_block["role"] == turn["role"], merged).otherwise(
            concat(blocks, array(new_block))
        )

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), append_turn)


def _add_markers(block: Column, loss_roles: Sequence[str]) -> Column:
    """Escape each text of a block and attach its ``before`` and ``after`` markers and its loss flag."""
    header = concat(lit(OPEN), escape(block["role"]), lit(BODY))

    def build_piece(text: Column, index: Column) -> Column:
        return struct(
            when(index == 0, header).otherwise(NEXT).alias("before"),
            escape(text).alias("body"),
            when(index == F.size(block["texts"]) - 1, CLOSE)
            .otherwise("")
            .alias("after"),
            block["role"].isin(*loss_roles).alias("has_loss"),
        )

    return transform(block["texts"], build_piece)


def _render(pieces: Column) -> Column:
    def build_loss_span(piece: Column, piece_end: Column) -> Column:
        end = piece_end - length(piece["after"])
        return when(piece["has_loss"], span(end - length(piece["body"]), end))

    def build_example(rendered: Column) -> Column:
        spans = zip_with(
            pieces, prefix_sums(transform(rendered, length)), build_loss_span
        )
        return struct(
            array_join(rendered, "").alias("text"),
            array_compact(spans).alias("loss_spans"),
        )

    return bind(
        transform(pieces, lambda piece: concat(piece.before, piece.body, piece.after)),
        build_example,
    )
