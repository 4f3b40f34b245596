"""Format the top-ranked branches of reply trees as training texts with loss masks."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, batch_to_columns, map_texts
from tillwatch.llm.reply_trees import best_paths

LOSS_ROLES = ("assistant",)

_PARSED_SCHEMA = "turns array<struct<role string, text string>>, loss_text string"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, `separator`, text and `closing`.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every control string. The escaping is lossless and prevents a message from ending
    its turn early or injecting another turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    # Additional strings that common tokenizers and templates treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        non_leading_chars = "".join(control[1:] for control in self.controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in non_leading_chars
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first character"
                " that stands inside no control string"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped within a message."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in a role or text, treating null as empty."""
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), rf"\\|(?={control_pattern})(?s:.)", r"$0\\"
        )

    def unescape(self, escaped: str) -> str:
        """Remove the backslashes inserted by `escape`."""
        return re.sub(r"\\(\\?)", r"\1", escaped)

    def parse(self, formatted: str) -> list[tuple[str, ...]]:
        """Parse a formatted conversation into one (role, text) tuple per turn."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.separator))) for turn in turns]


DEFAULT_TEMPLATE = ChatTemplate()


def turns_as_trees(turns_df: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Every row becomes a turn, including duplicates. Rows are ordered by `turn` (nulls last), then
    by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_number = F.row_number().over(turn_window)
    return turns_df.fillna("", ["role", "text"]).select(
        F.col("conv_id").alias("tree_id"),
        turn_number.alias("message_id"),
        F.nullif(turn_number - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def format_turns(
    messages_df: DataFrame,
    branches: int = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Format the turns on the top `branches` paths of each tree, as ranked by `best_paths`.

    `messages_df` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Returns
    `tree_id`, `branch`, `branch_score`, `position`, `written` (the formatted turn) and `n_learned`
    (the escaped text length for `loss_roles`, otherwise null). Trees may have any size and depth.

    A null role or text is treated as empty, and texts are never truncated. Rows with a null tree
    or message id are dropped; the rest are deduplicated on those ids, keeping the highest score.
    Other columns are ignored, and empty input returns no rows.
    """
    keys = ["tree_id", "message_id"]
    content = F.struct("score", "parent_id", "role", "text")
    deduped_df = (
        messages_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max(content).alias("content"))
    )
    deduped_df = frames.materialize(deduped_df.select(*keys, "content.*"), "messages")
    escaped_role = template.escape(F.col("role"))
    header = F.concat(F.lit(template.opening), escaped_role, F.lit(template.separator))
    return (
        best_paths(deduped_df, branches)
        .join(deduped_df, keys)
        .withColumn("body", template.escape(F.col("text")))
        .select(
            *("tree_id", "branch", "branch_score", "position"),
            F.concat(header, "body", F.lit(template.closing)).alias("written"),
            F.when(F.col("role").isin(*loss_roles), F.length("body")).alias(
                "n_learned"
            ),
        )
    )


def format_reply_trees(
    messages_df: DataFrame,
    branches: int = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Concatenate the output of `format_turns` into one conversation per branch.

    Returns `tree_id`, `branch`, `branch_score`, `n_turns`, the formatted `text`, and `loss_spans`:
    the code point ranges (`stop` exclusive) covering the texts of `loss_roles`. Each conversation
    must fit in a single row.
    """
    turns_df = format_turns(messages_df, branches, template, loss_roles)
    branch_keys = ["tree_id", "branch"]
    running_window = Window.partitionBy(*branch_keys).orderBy("position")
    stop = F.sum(F.length("written")).over(running_window) - len(template.closing)
    span = F.struct((stop - F.col("n_learned")).alias("start"), stop.alias("stop"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "written")))
    return (
        turns_df.withColumn("span", F.when(F.col("n_learned").isNotNull(), span))
        .groupBy(*branch_keys)
        .agg(
            F.max("branch_score").alias("branch_score"),
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns.written, "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add `turns` and `loss_text` (the text in the loss spans) from `text` and `loss_spans` only."""
    formatted_df = formatted_df.drop("turns", "loss_text")

    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        turns, loss_texts = [], []
        for row in chunk.select(["text", "loss_spans"]).to_pylist():
            turns.append(template.parse(row["text"]))
            span_texts = (
                row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]
            )
            loss_texts.append("".join(map(template.unescape, span_texts)))
        return batch_to_columns(chunk) | {"turns": turns, "loss_text": loss_texts}

    schema = StructType(
        [*formatted_df.schema.fields, *StructType.fromDDL(_PARSED_SCHEMA).fields]
    )
    return map_texts(formatted_df, parse_chunk, schema)
