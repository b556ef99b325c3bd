"""Walk-forward backtesting with monthly retraining over the policy history."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, trunc

from claimlens.models.boosting import fit_trees
from claimlens.models.scoring import predict_margin_by_key
from claimlens.models.training_set import fits_at_once
from claimlens.models.trees import TreeModel
from claimlens.operators.ranking import margin_metrics
from claimlens.session import map_in_parallel
from claimlens.settings import Settings
from claimlens.sources.inputs import records_to_dataframe

_TEST_MONTH_SCHEMA = {"month_start": "date", "n_train": "bigint", "fit": "int"}


def backtest(
    policies: DataFrame, settings: Settings, min_train_months: int = 12
) -> DataFrame:
    """Evaluate each month with a model trained on all policies that started before it.

    ``policies`` must be typed and labelled. A month is evaluated only if at least
    ``min_train_months`` earlier months contain policies.
    """
    spark = policies.sparkSession
    dated_df = policies.filter(col("policy_date").isNotNull())
    dated_df = dated_df.withColumn("month_start", trunc("policy_date", "month"))
    month_counts = sorted(dated_df.groupBy("month_start").count().collect())
    train_sizes = accumulate((n for _, n in month_counts), initial=0)
    folds = [
        {"month_start": month, "n_train": n_train, "fit": index - min_train_months}
        for index, ((month, _), n_train) in enumerate(zip(month_counts, train_sizes))
        if index >= min_train_months
    ]

    def fit(fold: dict) -> TreeModel:
        return fit_trees(
            dated_df.filter(col("policy_date") < fold["month_start"]), settings
        )

    models = map_in_parallel(
        spark, fit, folds, fits_at_once(spark, sum(n for _, n in month_counts))
    )
    scored_df = dated_df.join(
        broadcast(records_to_dataframe(spark, folds, _TEST_MONTH_SCHEMA)), "month_start"
    )
    scored_df = scored_df.withColumn(
        "margin", predict_margin_by_key(col("fit"), models)
    )
    return margin_metrics(scored_df, ["month_start", "n_train"])
