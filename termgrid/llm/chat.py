"""Chat formatting with prefix-target expansion, using only Spark SQL functions.

Each assistant turn becomes one example: the text holds all turns up to and including it, and only that reply is
trainable. A turn is formatted as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Every `<|` in a
role or text is escaped with a trailing backslash, which prevents special token injection and is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.operators.skew import repartition_by_keys

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TARGET_ROLE = "assistant"
EXAMPLES_PER_TASK = 32

_MARKER_OPENING = "<|"
_ESCAPED_OPENING = "<|\\"
_ESCAPED_LINE_BREAK = "<|n"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(_MARKER_OPENING), F.lit(_ESCAPED_OPENING))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_OPENING), F.lit(_MARKER_OPENING))


def render_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ESCAPED_LINE_BREAK))
    return F.concat(
        F.lit(TURN_START),
        role,
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(f"{TURN_END}\n"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = F.instr(turn, "\n")
        role = F.substring(turn, len(TURN_START) + 1, newline_pos - len(TURN_START) - 1)
        return F.struct(
            unescape(F.replace(role, F.lit(_ESCAPED_LINE_BREAK), F.lit("\n"))).alias(
                "role"
            ),
            unescape(F.substr(turn, newline_pos + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted_text, f"\\Q{TURN_END}\\E\n"), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped substring of an example's `text` covered by its loss mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))


def expand_conversations(
    turns_df: DataFrame,
    train_on_end_marker: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and a loss mask given by `loss_start` (zero-based) and
    `loss_length` in code points. `is_whole` flags the example containing all turns. If a conversation does not end
    with an assistant turn, that example is an extra row with an empty mask and `has_target` false, so that no turn is
    lost. Filter it out before training.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls last), then by role and text, and
    duplicate rows become duplicate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input produces no examples. Texts are never truncated. A conversation must fit in one row, as its last
    example does. Its examples are distributed across tasks because their total size is quadratic in the turn count.
    """
    short_df, long_df = expand_by_length(
        turns_df, train_on_end_marker, examples_per_task
    )
    return short_df.union(long_df)


def expand_by_length(
    turns_df: DataFrame,
    train_on_end_marker: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return the `expand_conversations` examples separately for short (single-task) and long conversations.

    The first DataFrame is still partitioned by `conv_id`. A union discards that partitioning, so grouping each
    DataFrame by conversation separately avoids shuffling the texts of the short conversations.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    ends_expr = f"filter(sequence(1, size(turns)), n -> turns[n - 1].role = '{TARGET_ROLE}' OR n = size(turns))"
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", render_turn).alias("rendered"),
            F.expr(ends_expr).alias("ends"),
        )
        .withColumn("last", F.size("rendered"))
    )
    is_long = F.size("ends") > examples_per_task
    chunks_df = (
        conversations_df.filter(is_long)
        .withColumn(
            "first", F.expr(f"explode(sequence(1, size(ends), {examples_per_task}))")
        )
        .withColumn("ends", F.slice("ends", F.col("first"), examples_per_task))
        .selectExpr(
            "conv_id", "slice(rendered, 1, array_max(ends)) AS rendered", "ends", "last"
        )
    )
    short_df = conversations_df.filter(~is_long)
    long_df = repartition_by_keys(chunks_df, "conv_id", "ends")
    return _build_examples(short_df, train_on_end_marker), _build_examples(
        long_df, train_on_end_marker
    )


def _build_examples(
    conversations_df: DataFrame, train_on_end_marker: bool
) -> DataFrame:
    """Build one example per entry in `ends` from the corresponding prefix of the `rendered` turns."""
    examples_df = conversations_df.selectExpr(
        "conv_id", "rendered", "last", "explode(ends) AS n_turns"
    ).selectExpr(
        "conv_id",
        "n_turns",
        "concat_ws('', slice(rendered, 1, n_turns)) AS text",
        "rendered[n_turns - 1] AS last_turn",
        "n_turns = last AS is_whole",
    )
    target_prefix = f"{TURN_START}{TARGET_ROLE}\n"
    ignored_suffix_len = 1 if train_on_end_marker else len(TURN_END) + 1
    has_target = F.col("last_turn").startswith(target_prefix)
    loss_length = F.when(
        has_target, F.length("last_turn") - len(target_prefix) - ignored_suffix_len
    ).otherwise(0)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        (F.length("text") - ignored_suffix_len - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
        has_target.alias("has_target"),
        "is_whole",
    )


def round_trip_digests(
    turns_df: DataFrame, examples_per_task: int = EXAMPLES_PER_TASK
) -> DataFrame:
    """Expand all conversations and return their `conversation_digests`. Only long ones are shuffled more than once."""
    short_df, long_df = expand_by_length(turns_df, examples_per_task=examples_per_task)
    return conversation_digests(short_df).union(conversation_digests(long_df))


def conversation_digests(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from examples, to verify lossless formatting and correct loss masks.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns` turns. `loss_chars` and
    `loss_sha256` cover all trainable text in order. `formatted_chars` is the total length of all examples.
    """
    turns = F.when(F.col("is_whole"), parse_turns(F.col("text")))
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    parsed_df = examples_df.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("n_turns", trainable_text().alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    return (
        parsed_df.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(transcript, 256)).alias("turns_sha256"),
            F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias(
                "loss"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )
