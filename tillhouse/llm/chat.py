"""Build training examples from conversations by prefix-target expansion, without Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

_TURNS_PER_TASK = 64


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as `<|turn|>role<|text|>text<|end|>`.

    A marker or `reserved` string inside a role or text is escaped with a backslash after its first
    character, so `</s>` becomes `<\/s>`. Backslashes are doubled, so escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    # Special tokens used by common tokenizers and chat templates.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError("A control string needs two characters and no backslash")
        if any(
            marker[0] in other[1:]
            for marker in self._markers
            for other in self._markers
        ):
            raise ValueError(
                "The first character of a marker may not stand inside a marker"
            )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def _controls(self) -> tuple[str, ...]:
        return *self._markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all special tokens and backslashes in `text`."""
        suffixes_by_char: dict[str, list[str]] = {}
        for token in self._controls:
            suffixes_by_char.setdefault(token[0], []).append(_escape_regex(token[1:]))
        patterns = (
            f"{_escape_regex(char)}(?={'|'.join(suffixes)})"
            for char, suffixes in suffixes_by_char.items()
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Format the role header that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def write_turn(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        return concat(self.header(role), self.escape(text), lit(self.turn_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse concatenated formatted turns into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                split_part(body, lit(self.text_start), lit(n)) for n in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _escape_regex(self.turn_end)), ""), parse_turn
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    target_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per `target_role` turn: all turns up to it, with loss on that turn only.

    Reads `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, `n_turns` (the number of turns
    in the example), `is_whole` (whether it is the full conversation), the formatted `text`, and
    the loss mask as the zero-based code point range [`loss_start`, `loss_end`). `train_turn_end`
    extends the mask over the end-of-turn marker. With `keep_unanswered`, a conversation that does
    not end in a target turn gets an extra full example with an empty mask, so no turn is dropped.

    Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Empty
    input gives no examples. Nothing is truncated, so a full conversation must fit in one string.
    Output size is quadratic in conversation length, so long conversations are split across tasks.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    sorted_turns = sort_array(collect_list(turn))
    conversations = turns.groupBy("conv_id").agg(
        transform(
            sorted_turns, lambda t: template.write_turn(t["role"], t["text"])
        ).alias("turns")
    )

    n_turns = col("n_turns")
    header = template.header(lit(target_role))
    last_turn = element_at("turns", n_turns)
    is_target = last_turn.startswith(header)
    is_whole = n_turns == col("total")
    examples = (
        _chunk_conversations(conversations)
        .withColumn("n_turns", explode(sequence("first", size("turns"))))
        .filter(is_target | (is_whole & lit(keep_unanswered)))
        .select(
            "conv_id",
            n_turns.cast("long"),
            is_whole.alias("is_whole"),
            concat_ws("", F.slice("turns", 1, n_turns)).alias("text"),
            when(is_target, length(last_turn) - length(header))
            .otherwise(0)
            .alias("reply"),
        )
    )
    text_length = length("text").cast("long")
    excluded_length = least(
        "reply", lit(0 if train_turn_end else len(template.turn_end))
    )
    loss_mask = {
        "loss_start": text_length - col("reply"),
        "loss_end": text_length - excluded_length,
    }
    return examples.withColumns(loss_mask).drop("reply")


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of examples built with `keep_unanswered`, to verify lossless formatting.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` (each turn's role and text, each followed
    by a newline); `loss_chars` and `loss_sha256` (all text in the loss masks, unescaped, in order);
    and the total `formatted_chars` across its `n_examples` examples.
    """
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.read_turns(col("text"))).alias("turns"),
        struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("reply"))["text"]).alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _chunk_conversations(conversations: DataFrame) -> DataFrame:
    """Split conversations into chunks that start at turn `first` and carry all `turns` up to their end.

    Chunks after the first are rebalanced across tasks.
    """
    chunk_start = col("first")
    total_turns = size("turns")
    chunk_starts = explode(sequence(lit(1), total_turns, lit(_TURNS_PER_TASK)))
    context = F.slice("turns", 1, chunk_start + (_TURNS_PER_TASK - 1))
    chunks = conversations.withColumn("first", chunk_starts).select(
        "conv_id", chunk_start, total_turns.alias("total"), context.alias("turns")
    )
    return chunks.filter(chunk_start == 1).union(
        chunks.filter(chunk_start > 1).hint("rebalance")
    )


def _escape_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
