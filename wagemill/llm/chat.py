"""Convert conversations to training examples, one per assistant turn, using only Spark SQL.

The chat template starts with ``<s>``. User turns are rendered as ``[INST]text[/INST]`` and all
others as ``[ROLE]role[/ROLE]text</s>``. In roles and texts, ``&``, ``<`` and ``[`` are escaped as
character references, so content cannot be mistaken for a marker and can be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.llm.frames import bind, text_or_empty

BEGIN, END = "<s>", "</s>"
USER_OPEN, USER_CLOSE = "[INST]", "[/INST]"
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    """Escape text so that it contains no template markers."""
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the exact original text."""
    for char, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _render_turn(role: Column, text: Column) -> Column:
    user_turn = F.concat(F.lit(USER_OPEN), escape(text), F.lit(USER_CLOSE))
    other_turn = F.concat(
        F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE), escape(text), F.lit(END)
    )
    return F.when(role == "user", user_turn).otherwise(other_turn)


def expand_replies(conversations: DataFrame) -> DataFrame:
    """Build one example per assistant turn, with all preceding turns as context.

    Expects ``conv_id``, ``turn``, ``role`` and ``text`` columns. Each example has ``conv_id``,
    ``n_turns``, the formatted ``text``, and a loss mask covering only the last reply, given as the
    zero-based code point range [``loss_start``, ``loss_end``). ``is_last`` marks the example that
    contains the full conversation. If it does not end with a reply, it is not ``trainable`` and
    its mask is empty; it is still emitted so that no turn is lost.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored. Turns are shuffled once, before being expanded into
    examples. Each example includes its full context, so a conversation must fit in one row.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("piece", _render_turn(F.col("role"), F.col("text")))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = turns.select(
        "conv_id",
        "piece",
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        (F.sum(F.length("piece")).over(cumulative_window) + len(BEGIN)).alias("end"),
        (F.col("role") == "assistant").alias("trainable"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )

    trainable, end = F.col("trainable"), F.col("end")
    reply_start = end - F.length("piece") + len(f"{ROLE_OPEN}assistant{ROLE_CLOSE}")
    example_metadata = F.struct(
        "n_turns",
        "end",
        F.when(trainable, reply_start).otherwise(end).alias("loss_start"),
        F.when(trainable, end - len(END)).otherwise(end).alias("loss_end"),
        "trainable",
        "is_last",
    )
    rendered_turns = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"]
    transcripts = turns_with_offsets.groupBy("conv_id").agg(
        F.concat(F.lit(BEGIN), F.array_join(rendered_turns, "")).alias("transcript"),
        F.collect_list(F.when(trainable | F.col("is_last"), example_metadata)).alias(
            "cuts"
        ),
    )
    return transcripts.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", end.cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        "trainable",
        "is_last",
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example into the ``role`` and original ``text`` of each turn."""

    def parse_turn(segment: Column) -> Column:
        def extract_between(open_tag: str, close_tag: str) -> Column:
            return F.substring_index(
                F.substring_index(segment, close_tag, 1), open_tag, -1
            )

        is_user = segment.startswith(USER_OPEN)
        role = F.when(is_user, "user").otherwise(extract_between(ROLE_OPEN, ROLE_CLOSE))
        text = F.when(is_user, extract_between(USER_OPEN, USER_CLOSE)).otherwise(
            extract_between(ROLE_CLOSE, END)
        )
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    segments = F.split(formatted_text, rf"(?=\Q{USER_OPEN}\E|\Q{ROLE_OPEN}\E)")
    return bind(
        segments, lambda arr: F.transform(F.slice(arr, 2, F.size(arr)), parse_turn)
    )


def extract_loss_masked_text() -> Column:
    """Return the original text covered by the loss mask of an ``expand_replies`` row."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("text", start + 1, end - start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute digests to audit that examples preserve each conversation and train on its replies.

    Returns, per conversation: the turn count and a digest of the newline-terminated roles and
    texts; the length and digest of all text covered by loss masks; and the count and total length
    of the examples.
    """

    def hash_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        )
        count = F.size(turns).cast("long")
        return F.struct(
            count.alias("count"), F.sha2(F.array_join(lines, ""), 256).alias("sha256")
        )

    parsed_examples = examples.select(
        "conv_id",
        F.when(F.col("is_last"), bind(parse_turns(F.col("text")), hash_turns)).alias(
            "turns"
        ),
        F.struct("n_turns", extract_loss_masked_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    totals = parsed_examples.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "replies"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        F.col("turns.count").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
