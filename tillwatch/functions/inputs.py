"""Definitions of the sixteen model inputs, shared by training and all scoring paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.values import finite_or_null, number
from tillwatch.schema import FEATURES

# Exclusive thresholds for the `high_amount` and `is_young` flags.
HIGH_AMOUNT = 200
YOUNG_AGE = 25

FillValues = Mapping[str, float | None]


def _per_unit(amount: Column, units: Column) -> Column:
    return finite_or_null(F.try_divide(amount, units + 1))


# Maps each derived input to its formula and the imputed features it depends on.
_DERIVATIONS = {
    "amount_per_item": (_per_unit, ["transaction_amount", "num_items"]),
    "high_amount": (lambda amount: amount > HIGH_AMOUNT, ["transaction_amount"]),
    "distance_velocity_ratio": (_per_unit, ["distance_from_home", "velocity_score"]),
    "is_young": (lambda age: age < YOUNG_AGE, ["customer_age"]),
}


def model_inputs(
    fill_values: FillValues, column_mapping: Mapping[str, str] | None = None
) -> dict[str, Column]:
    """Build expressions for the imputed and derived features, in model input order.

    Ratios with a zero denominator are null. `column_mapping` maps feature names to source
    columns where the names differ.
    """
    imputed = {
        name: number((column_mapping or {}).get(name, name), fill_values[name])
        for name in FEATURES
    }
    return imputed | {
        name: formula(*(imputed[feature] for feature in features)).cast("double")
        for name, (formula, features) in _DERIVATIONS.items()
    }


def dependent_inputs(feature: str) -> list[str]:
    """Return the model inputs that depend on `feature`, including the feature itself."""
    return [
        feature,
        *(name for name, (_, features) in _DERIVATIONS.items() if feature in features),
    ]
