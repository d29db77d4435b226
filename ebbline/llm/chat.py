"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are context, and the
loss mask covers only its text. A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``.
Backslashes and ``<|`` in roles and texts are escaped, so content cannot inject turn delimiters
and every example can be parsed back losslessly.

Turns are shuffled once, and each conversation is rendered once; its examples are prefixes of that
transcript. A single task generates them all, so it can run out of memory on a conversation with
thousands of turns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import bind, prefix_sums
from ebbline.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: Column) -> Column:
    """Escape backslashes and ``<|`` so the text contains no turn delimiters."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape(text: Column) -> Column:
    """Restore the original value of an escaped text or role."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n")
        )

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")


def _example_boundaries(
    turns: Column, target_role: str, keep_unanswered: bool
) -> Column:
    """Compute the end boundary and loss mask offsets of each example in a conversation."""

    def build_boundaries(offsets: Column) -> Column:
        def build_boundary(turn: Column, index: Column) -> Column:
            end = offsets[index + 1]
            trainable = turn.role == target_role
            loss_end = end - len(TURN_END)
            return F.struct(
                (index + 1).cast("long").alias("n_turns"),
                (index + 1 == F.size(turns)).alias("is_last"),
                trainable.alias("trainable"),
                F.when(trainable, offsets[index] + F.instr(turn.written, "\n"))
                .otherwise(loss_end)
                .alias("loss_start"),
                loss_end.alias("loss_end"),
            )

        return F.transform(turns, build_boundary)

    boundaries = bind(
        prefix_sums(F.transform(turns, lambda turn: F.length(turn.written))),
        build_boundaries,
    )
    return F.filter(
        boundaries, lambda x: x.trainable | (x.is_last & F.lit(keep_unanswered))
    )


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand conversations into one training example per ``target_role`` turn.

    Expects ``conv_id``, ``turn``, ``role`` and ``text`` columns. Returns ``conv_id``, ``n_turns``
    (turns in the example), ``is_last`` (whether it spans the whole conversation), ``trainable``,
    the formatted ``text``, and the loss mask as the code point range ``[loss_start, loss_end)``.
    With ``keep_unanswered``, a conversation that ends on another role yields an extra example with
    the full transcript and an empty mask, so that no turn is dropped.

    A null role or text is treated as empty, and null ids form one conversation. Turns are sorted
    by number (nulls last), then by role and text; duplicate rows remain separate turns. Nothing is
    truncated. Other columns are ignored, and empty input produces no examples.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    rendered = F.concat(
        F.lit(TURN_START),
        _escape_role(role),
        F.lit("\n"),
        escape(text),
        F.lit(TURN_END),
    )
    turn = F.struct(
        F.isnull("turn"), "turn", role.alias("role"), rendered.alias("written")
    )
    conversations_df = (
        turns.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.written", "").alias("transcript"),
            _example_boundaries(F.col("turns"), target_role, keep_unanswered).alias(
                "cuts"
            ),
        )
    )
    prefix = F.left("transcript", (F.col("loss_end") + len(TURN_END)).cast("int"))
    return conversations_df.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        "is_last",
        "trainable",
        prefix.alias("text"),
        "loss_start",
        "loss_end",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of turns with unescaped ``role`` and ``text``."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text() -> Column:
    """Extract the unescaped text covered by the loss mask of an `expand_examples` row."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("text", start + 1, end - start))
