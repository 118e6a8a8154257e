"""Map fraud probabilities to predicted classes, risk tiers and prediction outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Fraud is predicted at or above this probability.
DECISION_THRESHOLD = 0.5
# An alert is raised at or above this probability.
CRITICAL_PROBABILITY = 0.9

# (tier name, lower bound), highest first. Bounds are exclusive for categories and inclusive for levels.
RISK_CATEGORIES = (("high_risk", 0.8), ("medium_risk", 0.5))
RISK_LEVELS = (("CRITICAL", CRITICAL_PROBABILITY), ("HIGH", 0.7), ("MEDIUM", 0.5))

# (label, predicted class) -> outcome name used by analysts.
OUTCOMES = {
    (1, 1): "Correct - Caught Fraud",
    (0, 0): "Correct - Normal",
    (1, 0): "Missed Fraud",
    (0, 1): "False Alarm",
}


def assign_tier(
    probability_col: str,
    tiers: Sequence[tuple[str, float]],
    default_tier: str,
    *,
    inclusive: bool
) -> Column:
    """Return the first tier whose lower bound is satisfied, or ``default_tier`` if none is or the probability is null."""
    probability = col(probability_col)
    cases = [
        when(probability >= bound if inclusive else probability > bound, name)
        for name, bound in tiers
    ]
    return coalesce(*cases, lit(default_tier))


def risk_category(probability_col: str = "fraud_probability") -> Column:
    """Assign one of the three risk categories used in the prediction table."""
    return assign_tier(probability_col, RISK_CATEGORIES, "low_risk", inclusive=False)


def risk_level(probability_col: str = "fraud_probability") -> Column:
    """Assign one of the four risk levels used by investigators."""
    return assign_tier(probability_col, RISK_LEVELS, "LOW", inclusive=True)


def predicted_class(
    probability_col: str = "fraud_probability", threshold: float = DECISION_THRESHOLD
) -> Column:
    return (col(probability_col) >= threshold).cast("int")


def is_critical(probability_col: str = "fraud_probability") -> Column:
    return col(probability_col) >= CRITICAL_PROBABILITY


def prediction_outcome(
    label_col: str = "actual_fraud", prediction_col: str = "predicted_fraud"
) -> Column:
    """Return the outcome name from ``OUTCOMES``; null unless the label and predicted class are both 0 or 1."""
    cases = [
        when((col(label_col) == label) & (col(prediction_col) == prediction), name)
        for (label, prediction), name in OUTCOMES.items()
    ]
    return coalesce(*cases)
