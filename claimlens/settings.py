"""Settings shared by training, scoring and monitoring."""

import tomllib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimlens.errors import SettingsError
from claimlens.schema import (
    FLAG,
    LABEL,
    PREDICTION,
    get_feature_names,
    get_features_by_role,
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a gradient-boosted tree model.

    Attributes:
        n_rounds: Maximum number of boosting rounds.
        learning_rate: Weight of each tree after the first, which Spark ML gives a weight of 1.
        row_share: Fraction of rows sampled for each tree.
        max_depth: Maximum tree depth, in splits from root to leaf.
        feature_share: Fraction of features considered at each split.
        min_leaf_weight: Minimum sum of p * (1 - p) in a leaf, where p is the overall claim rate.
    """

    n_rounds: int = 25
    learning_rate: float = 0.2
    row_share: float = 1.0
    max_depth: int = 3
    feature_share: float = 0.5
    min_leaf_weight: int = 5


@dataclass(frozen=True)
class Settings:
    """User-configurable job settings.

    Attributes:
        model_name: Name used to register the model and look it up in the registry.
        experiment_id: Recorded with a model's first version; later versions inherit it.
        inherit_registry: Start from the input folder's registry rather than from an empty one.
        label: Name of the label column in the input and output tables.
        prediction: Name of the prediction column in the input and output tables.
        infer_features: Use all remaining policy and application columns instead of the built-in
            features: ``is_*`` columns are flags, strings are categorical and the rest are numeric.
        strict: Fail on invalid input or an undersized sample instead of quarantining and
            continuing.
        seed: Random seed for the split, folds, sampling, hyperparameter search and trees.
        test_share: Fraction of labelled policies held out for testing; the count is rounded up.
        quick: Train a trial model on a sample, without the equipment flags.
        quick_sample_size: Number of policies sampled in quick mode.
        tune: Run a hyperparameter search instead of using ``trees``.
        tune_on_drift: Also rerun the search when retraining for drift, which is much slower.
        stop_early: Use early stopping on average precision even when not tuning.
        n_candidates: Number of hyperparameter candidates in the random search.
        n_folds: Number of stratified cross-validation folds per candidate.
        patience: Number of consecutive rounds without improvement before boosting stops.
        sample_size: Number of rows for sampled scoring, and per day for sampled monitoring.
        drift_threshold: Minimum distance at which a column is considered drifted.
        retrain_threshold: Minimum daily prediction drift that triggers retraining.
        trees: Tree hyperparameters used when not tuning.
    """

    model_name: str = "claims_status_classifier"
    experiment_id: str = "0"
    inherit_registry: bool = True
    label: str = LABEL
    prediction: str = PREDICTION
    infer_features: bool = False
    strict: bool = False
    seed: int = 42
    test_share: float = 0.2
    quick: bool = False
    quick_sample_size: int = 10_000
    tune: bool = True
    tune_on_drift: bool = False
    stop_early: bool = False
    n_candidates: int = 5
    n_folds: int = 5
    patience: int = 15
    sample_size: int = 1_000
    drift_threshold: float = 0.1
    retrain_threshold: float = 0.5
    trees: TreeSettings = TreeSettings()

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise SettingsError("test_share must lie between 0 and 1")
        if self.label == self.prediction:
            raise SettingsError("label and prediction must have different names")
        if self.n_folds < 2:
            raise SettingsError("n_folds must be at least 2")
        for name in ("quick_sample_size", "n_candidates", "patience", "sample_size"):
            if getattr(self, name) < 1:
                raise SettingsError(f"{name} must be at least 1")

    @property
    def stored_names(self) -> dict[str, str]:
        """Mapping from canonical column names to the names used in stored tables."""
        return {LABEL: self.label, PREDICTION: self.prediction}

    def features(self, policies: DataFrame) -> tuple[str, ...]:
        """Return the feature columns of ``policies`` used for training with these settings."""
        excluded = get_features_by_role(policies, FLAG) if self.quick else ()
        return tuple(
            name for name in get_feature_names(policies) if name not in excluded
        )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file, using defaults for missing keys."""
        try:
            with open(path, "rb") as file:
                config = tomllib.load(file)
            return cls(**config | {"trees": TreeSettings(**config.get("trees", {}))})
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error


DEFAULTS = Settings()
