"""Gradient-boosted tree model with fill values and column expressions for scoring raw features."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.inputs import FillValues, dependent_inputs, model_inputs
from tillwatch.functions.values import sigmoid
from tillwatch.models.kernels import (
    Tree,
    compute_perturbed_margins,
    compute_shap_values,
    expected_value,
    iter_staged_margins,
    shapley_weights,
    to_batch,
    to_lists,
)
from tillwatch.sources.files import Location

# Models are sent to every executor, so their size is capped. The limit fits 1,000 full trees of
# depth 10, the largest configuration used in tuning.
MAX_NODES = 2_100_000
_CACHED_LEAVES = 4_096


@dataclass(frozen=True)
class TreeModel:
    """A self-contained transaction scoring model. Predictions are tagged with its `version`."""

    base_margin: float
    fill_values: FillValues
    trees: Sequence[Tree]
    version: str = "unregistered"

    def __post_init__(self) -> None:
        n_nodes = sum(len(tree.covers) for tree in self.trees)
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"A model may have {MAX_NODES:,} nodes; this one has {n_nodes:,}"
            )

    @classmethod
    def load(cls, file: Location) -> "TreeModel":
        """Load a model from JSON, using the file name as its version."""
        payload = file.read_json()
        trees = [Tree(**tree) for tree in payload["trees"]]
        version = file.name.removesuffix(".json")
        return cls(payload["base_margin"], payload["fill_values"], trees, version)

    def save(self, file: Location) -> None:
        """Write the base margin, fill values and trees to a single JSON file."""
        file.write_json(
            {
                "base_margin": self.base_margin,
                "fill_values": dict(self.fill_values),
                "trees": [tree._asdict() for tree in self.trees],
            }
        )

    def probability(self) -> Column:
        """Return the unrounded fraud probability, even for rows with missing features."""
        return sigmoid(self.margin())

    def margin(self) -> Column:
        """Return the log-odds of fraud."""
        return self.staged_margins([len(self.trees)])[0]

    def staged_margins(self, tree_counts: Sequence[int]) -> Column:
        """Return the margins at each of the ascending `tree_counts`, in one pass over the trees."""
        base_margin = float(self.base_margin)
        trees = self.trees
        counts = set(tree_counts)

        @F.arrow_udf("array<double>")
        def tree_margins(inputs: pa.Array) -> pa.Array:
            stages = enumerate(
                iter_staged_margins(base_margin, trees[: max(counts)], to_batch(inputs))
            )
            return to_lists(
                [margins for n_trees, margins in stages if n_trees in counts]
            )

        return tree_margins(self._inputs())

    def swapped_margins(self, replacements: Mapping[str, str]) -> Column:
        """Return the baseline margin, then one margin per feature read from its replacement column.

        Each replacement passes only the affected inputs to the UDF and re-evaluates only the
        trees that split on them.
        """
        base_margin = float(self.base_margin)
        trees = self.trees

        @F.arrow_udf("array<double>")
        def tree_margins(*inputs: pa.Array) -> pa.Array:
            batch, *overrides = map(to_batch, inputs)
            return to_lists(
                compute_perturbed_margins(base_margin, trees, batch, [{}, *overrides])
            )

        def build_override(feature: str) -> Column:
            inputs = model_inputs(self.fill_values, {feature: replacements[feature]})
            return F.struct(
                *(inputs[name].alias(name) for name in dependent_inputs(feature))
            )

        return tree_margins(self._inputs(), *map(build_override, replacements))

    def expected_margin(self) -> float:
        """Return the expected margin when no inputs are known (the SHAP base value)."""
        return self.base_margin + sum(map(expected_value, self.trees))

    def shapley_values(self) -> Column:
        """Return SHAP values in model input order. They sum to `margin` minus `expected_margin`."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def tree_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_weights = lru_cache(_CACHED_LEAVES)(shapley_weights)
            for inputs in batches:
                yield to_lists(
                    compute_shap_values(trees, to_batch(inputs), get_weights)
                )

        return tree_contributions(self._inputs())

    def _inputs(self) -> Column:
        inputs = model_inputs(self.fill_values)
        return F.struct(*(value.alias(name) for name, value in inputs.items()))
