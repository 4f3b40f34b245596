"""Model registry backed by two store tables: model versions and their trees."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Row
from pyspark.sql import functions as F

from tillwatch.models.ensemble import MAX_NODES, TreeModel
from tillwatch.models.kernels import Tree
from tillwatch.operators.reshape import create_local_df
from tillwatch.schema import FEATURES, MODEL_TREES
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store

UNSTAGED, STAGING, LIVE, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)


class Registry:
    """Loads, registers and promotes models."""

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._versions = store.table("model_versions")
        self._trees = store.table("model_trees")

    def versions(self) -> list[Row]:
        """Return all registered versions, oldest first."""
        return sorted(self._versions.read().collect(), key=lambda row: row.version_no)

    def newest_in(self, stage: str) -> Row:
        """Return the latest version in `stage`."""
        stage_versions = [row for row in self.versions() if row.stage == stage]
        if not stage_versions:
            raise LookupError(f"No model is in stage {stage}")
        return stage_versions[-1]

    def load(self, model_ref: str = LIVE) -> TreeModel:
        """Load a model by stage, version number or file path."""
        if model_ref in STAGES:
            return self.load_versions([self.newest_in(model_ref)])[0]
        if model_ref.isdecimal():
            return self.load_versions([self._version(int(model_ref))])[0]
        return TreeModel.load(Location(self._spark, model_ref))

    def in_groups(self, versions: Sequence[Row]) -> Iterator[list[Row]]:
        """Yield groups of versions whose combined node count is at most `MAX_NODES`."""
        sizes_df = self._trees.read().groupBy("version_no").agg(F.sum(F.size("covers")))
        node_counts = defaultdict(int, sizes_df.collect())
        group = []
        total = 0
        for row in versions:
            if (size := node_counts[row.version_no]) > MAX_NODES:
                raise ValueError(
                    f"Version {row.version_no} has over {MAX_NODES:,} nodes"
                )
            if total + size > MAX_NODES:
                yield group
                group, total = [], 0
            group, total = [*group, row], total + size
        yield group

    def load_versions(self, versions: Sequence[Row]) -> list[TreeModel]:
        """Load the models for `versions` with a single read of the trees table."""
        is_requested = F.col("version_no").isin([row.version_no for row in versions])
        trees = defaultdict(list)
        for row in sorted(
            self._trees.read().filter(is_requested).collect(), key=lambda r: r.tree_id
        ):
            trees[row.version_no].append(Tree(*(row[name] for name in Tree._fields)))
        return [
            TreeModel(
                row.base_margin,
                dict(zip(FEATURES, row.fill_values, strict=True)),
                trees[row.version_no],
                str(row.version_no),
            )
            for row in versions
        ]

    def register(self, model: TreeModel, run_id: str) -> int:
        """Register a model under the next version number. Idempotent per `run_id`.

        Trees are written first, so every visible version can be loaded. If a run fails between
        the two writes, its version number stays reserved for that run.
        """
        latest_commit = self._trees.newest()
        stored_df = self._trees.read(with_origin=True)
        combined_df = self._versions.read(with_origin=True).unionByName(stored_df, True)
        run_version = F.max(F.when(F.col("run_id") == run_id, F.col("version_no")))
        reserved = F.when(
            F.col("tree_id").isNull() | F.col("run_id").isNotNull(), F.col("version_no")
        )
        version_no, max_version, max_id = combined_df.agg(
            run_version, F.max(reserved), F.max("tree_id")
        ).first()
        if version_no is None:
            version_no = (max_version or 0) + 1
            trees = [
                (i, version_no, *t)
                for i, t in enumerate(model.trees, (max_id or 0) + 1)
            ]
            trees_df = create_local_df(self._spark, trees, MODEL_TREES.toDDL())
            self._trees.append(
                trees_df.withColumn("run_id", F.lit(run_id)), after=latest_commit
            )
        fill_values = [model.fill_values[name] for name in FEATURES]
        version_df = create_local_df(
            self._spark,
            [(version_no, UNSTAGED, model.base_margin, fill_values)],
            "version_no bigint, stage string, base_margin double, fill_values array<double>",
        )
        self._versions.append_once(version_df, run_id)
        return version_no

    def promote(self, version_no: int, stage: str = LIVE) -> None:
        """Move a version to `stage`, archiving any it replaces in Staging or Production."""
        if stage not in STAGES:
            raise ValueError(f"The stage must be one of {', '.join(STAGES)}")
        is_target = F.col("version_no") == self._version(version_no).version_no
        is_replaced = (F.col("stage") == stage) & F.col("stage").isin(STAGING, LIVE)
        new_stage = (
            F.when(is_target, stage)
            .when(is_replaced, ARCHIVED)
            .otherwise(F.col("stage"))
        )
        self._versions.replace(
            self._versions.read(with_origin=True).withColumn("stage", new_stage)
        )

    def _version(self, version_no: int) -> Row:
        for row in self.versions():
            if row.version_no == version_no:
                return row
        raise LookupError(f"No model has version {version_no}")
