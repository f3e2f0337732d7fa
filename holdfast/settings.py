"""Job settings and their production defaults."""

from __future__ import annotations

from dataclasses import dataclass

RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")
GRADING_METHODS = ("probability", "composite")
MODEL_NAMES = (
    "logistic",
    "forest",
    "boosting",
    "boosting_deep",
    "boosting_deep_balanced",
)


def validate_risk_level(level: str) -> str:
    """Validate a case-insensitive risk level and return it in uppercase."""
    if level.upper() not in RISK_LEVELS:
        raise ValueError(
            f"unknown risk level {level!r}; choose one of {', '.join(RISK_LEVELS)}"
        )
    return level.upper()


def validate_grading_method(method: str) -> str:
    """Validate and return the risk grading method: "probability", or "composite" to add monthly spend and churn reasons."""
    if method not in GRADING_METHODS:
        raise ValueError(
            f"unknown grading {method!r}; choose one of {', '.join(GRADING_METHODS)}"
        )
    return method


def validate_count(count: int) -> int:
    """Validate that a top-N count is at least 1 and return it."""
    if count < 1:
        raise ValueError(f"a top list needs at least one customer, not {count}")
    return count


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum scores for the high and medium risk levels."""

    high: float = 0.55
    medium: float = 0.30

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= 1:
            raise ValueError("risk limits must satisfy 0 <= medium <= high <= 1")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data splitting, model training and model selection.

    `fit_on` sets the data used to fit imputation, encoding and scaling: "all", or
    "train" to avoid leakage from held-out customers. `select_on` sets the split whose
    AUC selects the model: "test", or "val" to keep the test set out of model selection.
    Trees consider up to `tree_bins` - 1 split points per feature; more bins cost time and memory.
    """

    models: tuple[str, ...] = ("logistic", "forest", "boosting")
    test_share: float = 0.2
    val_share: float = 0.1
    folds: int = 5
    seed: int = 42
    forest_trees: int = 200
    forest_depth: int = 8
    boosting_rounds: int = 200
    boosting_rate: float = 0.05
    boosting_depth: int = 4
    deep_boosting_depth: int = 5
    tree_bins: int = 32
    fit_on: str = "all"
    select_on: str = "test"

    def __post_init__(self) -> None:
        if not self.models or not set(self.models) <= set(MODEL_NAMES):
            raise ValueError(
                f"models must be among {', '.join(MODEL_NAMES)}, not {self.models}"
            )
        if (
            min(self.test_share, self.val_share) < 0
            or self.test_share + self.val_share >= 1
        ):
            raise ValueError(
                "the test and validation shares must leave customers to train on"
            )
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if self.fit_on not in ("all", "train"):
            raise ValueError('fit_on must be "all" or "train"')
        if self.select_on not in ("test", "val"):
            raise ValueError('select_on must be "test" or "val"')


@dataclass(frozen=True)
class RunSettings:
    """Settings for the main pipeline run.

    `extra_numbers` and `extra_categories` list non-standard columns to use as additional features.
    `discover_extras` instead uses all non-standard CSV columns, inferring their types from the values.
    `grading` sets how risk levels are assigned in the report, exports and plans (see `validate_grading_method`).
    `default_ids` generates sequential IDs for CSV records without a customer ID, instead of dropping them.
    `lenient_labels` also treats "yes", "1" and "true" (case-insensitive) as churn.
    `export_top` adds a list of the top N highest-risk customers to the exports.
    """

    training: TrainingSettings = TrainingSettings()
    limits: RiskThresholds = RiskThresholds()
    extra_numbers: tuple[str, ...] = ()
    extra_categories: tuple[str, ...] = ()
    discover_extras: bool = False
    grading: str = "probability"
    default_ids: bool = False
    lenient_labels: bool = False
    export_top: int | None = None
    plan_level: str = "HIGH"
    plan_customers: int = 10

    def __post_init__(self) -> None:
        if self.discover_extras and (self.extra_numbers or self.extra_categories):
            raise ValueError(
                "either name the extra columns or let them be discovered, not both"
            )
        validate_grading_method(self.grading)
        validate_risk_level(self.plan_level)
        validate_count(self.plan_customers)
        if self.export_top is not None:
            validate_count(self.export_top)

    @classmethod
    def from_dict(cls, config: dict) -> RunSettings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        try:
            training = TrainingSettings(**config.get("training", {}))
            limits = RiskThresholds(**config.get("limits", {}))
            return cls(**(config | {"training": training, "limits": limits}))
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from error


@dataclass(frozen=True)
class StreamSettings:
    """Settings for streaming queries.

    Without a trigger `interval` (such as "1 minute"), a query processes the available data and stops.
    `files_per_batch` caps the micro-batch size. Keyed tables are compacted every `compact_every` batches.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    compact_every: int = 20
