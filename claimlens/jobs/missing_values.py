"""Measure the effect of a missing numeric feature on predicted risk."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from claimlens.functions.values import sigmoid
from claimlens.models.bins import mean_of
from claimlens.models.boosting import boost
from claimlens.models.scoring import predict_margin
from claimlens.models.training_set import training_set
from claimlens.operators.cleaning import labelled_rows, valid_rows
from claimlens.workspace import Workspace


def measure_missing_value_effect(
    workspace: Workspace, policies: DataFrame, df: DataFrame, numeric_col: str
) -> DataFrame:
    """Fit and save a model on raw ``policies``, then score the valid rows of ``df`` in two ways.

    ``probability`` follows each split's learned default direction when ``numeric_col`` is missing.
    ``filled_probability`` imputes the training mean instead.
    """
    labelled = labelled_rows(policies)
    registry = workspace.registry
    settings = workspace.settings
    with training_set(labelled, settings.features(labelled)) as training:
        mean = mean_of(training.packed, numeric_col)
        fitted = boost(training, settings.trees, settings.seed)
    model = registry.load_model(registry.save_model(uuid.uuid4().hex, fitted))

    valid = valid_rows(df)
    probability = sigmoid(predict_margin(valid, model))
    scored = valid.withColumns({"probability": probability, "_given": col(numeric_col)})
    imputed = scored.withColumn(numeric_col, coalesce(numeric_col, lit(mean)))
    rescored = imputed.withColumn("filled_probability", probability)
    return rescored.withColumn(numeric_col, col("_given")).drop("_given")
