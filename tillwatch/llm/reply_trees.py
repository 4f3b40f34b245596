"""Select the top root-to-leaf paths of reply trees using iterative self-joins.

Each join doubles the distance to every message's known ancestor (binary lifting), so trees of
depth d take about log2(d) joins, and no task has to hold an entire tree.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm import frames


def best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the top paths per tree from messages (`tree_id`, `message_id`, `parent_id`, `score`).

    Returns `tree_id`, `branch` (1 is the best), `branch_score`, `position` (0 is the root) and
    `message_id`. A branch's score is the sum of its message scores, with null treated as 0. Ties
    go to the longer branch, then to the smaller leaf id. Message ids must be unique within a tree.
    A message whose parent is null or missing is a root. Messages that reach no root are dropped.
    """
    if max_branches < 1:
        raise ValueError("branches must be positive")
    parents = messages.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    base_level = messages.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id",
        "message_id",
        "ancestor",
        F.lit(1).cast("long").alias("length"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("total"),
    )
    levels = _binary_lifting_levels(base_level)

    non_leaves = (
        levels[0].select("tree_id", F.col("ancestor").alias("message_id")).distinct()
    )
    rooted = reduce(DataFrame.union, levels).filter("ancestor IS NULL")
    leaves = rooted.join(non_leaves, ["tree_id", "message_id"], "anti")
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("total"), F.desc("length"), "message_id"
    )
    paths = leaves.select(
        "tree_id",
        F.row_number().over(rank_window).alias("branch"),
        F.col("total").alias("branch_score"),
        (F.col("length") - 1).alias("position"),
        "message_id",
    ).filter(F.col("branch") <= max_branches)

    # Apply the longest jumps first, so a path stays a single row until a jump fits its length.
    for power, level in reversed(list(enumerate(levels[:-1]))):
        current = F.struct("position", "message_id")
        ancestor = F.struct(
            (F.col("position") - 2**power).alias("position"),
            F.col("ancestor").alias("message_id"),
        )
        paths = (
            paths.join(
                level.filter("ancestor IS NOT NULL"), ["tree_id", "message_id"], "left"
            )
            .select(
                "tree_id",
                "branch",
                "branch_score",
                F.inline(F.array(current, ancestor)),
            )
            .filter(F.col("position") >= 0)
        )
    return paths


def _binary_lifting_levels(base_level: DataFrame) -> list[DataFrame]:
    """Build the jump tables, where level k holds each message's `ancestor` 2**k steps up.

    `length` and `total` cover the path below that ancestor. A null ancestor means the message has
    passed its root and is excluded from later levels. Every iteration resolves at least one
    message this way, unless only cycles remain.
    """
    levels = [frames.materialize(base_level, "ancestors")]
    prev_unresolved = None
    while (n_unresolved := levels[-1].filter("ancestor IS NOT NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        level, prev_unresolved = levels[-1], n_unresolved
        rooted = (prev_level.filter("ancestor IS NULL") for prev_level in levels[:-1])
        ancestor_lookup = reduce(DataFrame.union, rooted, level).select(
            "tree_id",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "length", "total").alias("above"),
        )
        next_level = level.join(ancestor_lookup, ["tree_id", "ancestor"]).select(
            "tree_id",
            "message_id",
            "above.ancestor",
            *(
                (F.col(name) + F.col("above")[name]).alias(name)
                for name in ("length", "total")
            ),
        )
        levels.append(frames.materialize(next_level, "ancestors"))
    return levels
