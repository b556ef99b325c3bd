"""Permutation feature importance, measured by average precision."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from claimlens.models.scoring import BatchLayout, predict_margin
from claimlens.models.trees import TreeModel
from claimlens.operators.ranking import margin_metrics
from claimlens.operators.running import fits_window
from claimlens.operators.sampling import with_draw_no
from claimlens.schema import LABEL
from claimlens.session import shuffle_partitions
from claimlens.sources.inputs import records_to_dataframe
from claimlens.sources.scratch import checkpointed, staged

# Each row expands to one margin per feature and seed, far more data than the session's shuffle
# partitions are sized for.
_MARGINS_PER_TASK = 1_000_000


def permutation_scores(
    df: DataFrame, model: TreeModel, features: Sequence[str], n_repeats: int = 5
) -> DataFrame:
    """Compute average precision on typed, labelled rows with each feature permuted in turn.

    Each permutation sorts the rows by a seeded random key derived from ``row_index`` and gives
    each row the next row's value. All features share one permutation per seed. Features that no
    tree splits on keep the baseline score.
    """
    baseline = margin_metrics(
        df.withColumn("margin", predict_margin(df, model)), []
    ).first()
    baseline_ap = lit(baseline.average_precision).cast("double")

    # Each seed sorts a copy of the rows, so process large tables one seed at a time.
    seeds = list(range(n_repeats))
    rows_per_task = baseline.n_rows * n_repeats // shuffle_partitions(df.sparkSession)
    seed_batches = (
        [seeds] if fits_window(df, rows_per_task) else [[seed] for seed in seeds]
    )
    score_dfs = (
        _compute_permuted_average_precision(df, baseline.n_rows, model, batch)
        for batch in seed_batches
    )
    scores_df = reduce(DataFrame.union, score_dfs)

    feature_records = ({"feature": feature} for feature in features)
    features_df = records_to_dataframe(
        df.sparkSession, feature_records, {"feature": "string"}
    )
    mean_ap, min_ap, max_ap = (
        coalesce(agg_func("average_precision"), baseline_ap)
        for agg_func in (avg, F.min, F.max)
    )
    return (
        features_df.join(scores_df, "feature", "left")
        .groupBy("feature")
        .agg(
            lit(baseline.n_rows).cast("bigint").alias("n_rows"),
            baseline_ap.alias("baseline_ap"),
            mean_ap.alias("mean_ap"),
            min_ap.alias("min_ap"),
            max_ap.alias("max_ap"),
            (mean_ap / baseline_ap).alias("retained_share"),
        )
    )


def _compute_permuted_average_precision(
    df: DataFrame, n_rows: int, model: TreeModel, seeds: list[int]
) -> DataFrame:
    """Return the ``average_precision`` for each seed and each ``feature`` the model splits on."""
    layout = BatchLayout([model])
    n_features = len(layout.features)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, math.ceil(n_rows * len(seeds) * n_features / _MARGINS_PER_TASK)
    )

    seed_col = explode(lit(seeds)).alias("_seed")
    seeded_df = df.select("row_index", LABEL, *layout.features, seed_col)
    ranked_df = staged(with_draw_no(seeded_df, col("_seed"), ["_seed"], "row_index"))
    current_df = ranked_df.withColumn("_next_no", expr("draw_no % group_size + 1"))
    current_df = current_df.repartition(n_partitions, "_seed", "_next_no").alias("own")
    next_df = ranked_df.repartition(n_partitions, "_seed", "draw_no").alias("next")
    pairs_df = current_df.join(
        next_df, expr("own._seed = next._seed AND own._next_no = next.draw_no")
    )

    # Range partitioning reads its input twice; checkpoint so the trees are evaluated only once.
    margins = _permuted_margins(layout, model).alias("margins")
    scored_df = checkpointed(
        pairs_df.select("own._seed", "own.draw_no", f"own.{LABEL}", margins)
    )
    margins_df = scored_df.select(
        "*", posexplode("margins").alias("position", "margin")
    )
    margins_df = margins_df.withColumn(
        "ranking", col("_seed") * n_features + col("position")
    )

    metrics_df = margin_metrics(
        _floor_to_claim_margins(margins_df, n_partitions), ["ranking"]
    )
    feature_name = lit(layout.features).cast("array<string>")[
        col("ranking") % n_features
    ]
    return metrics_df.select(feature_name.alias("feature"), "average_precision")


def _floor_to_claim_margins(df: DataFrame, n_partitions: int) -> DataFrame:
    """Round each ``margin`` down to the nearest claim margin within its ``ranking``.

    The set of rows at or above each claim is preserved, so average precision is unchanged (ROC AUC
    and accuracy are not), while the curve shrinks from one point per margin to about one per claim.

    Margins are range-partitioned and never rounded below their partition's minimum. Ties may span
    partitions, which avoids skew on a frequent margin. Claims sort first within a tie, so no row
    drops below a claim it was tied with.
    """

    def floor_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered)
        for ranking in table["ranking"].unique():
            rows = table.filter(pc.equal(table["ranking"], ranking))
            margins = rows["margin"].to_numpy()
            is_claim = rows[LABEL].to_numpy() == 1
            thresholds = np.union1d(margins[is_claim], np.fmin.reduce(margins))
            floored = thresholds[thresholds.searchsorted(margins, "right") - 1]
            yield from rows.drop_columns("margin").append_column(
                "margin", [floored]
            ).to_batches()

    partitioned_df = df.repartitionByRange(
        n_partitions, "ranking", "margin", desc(LABEL), "draw_no"
    )
    partitioned_df = partitioned_df.select("ranking", LABEL, "margin")
    return partitioned_df.mapInArrow(floor_partition, partitioned_df.schema)


def _permuted_margins(layout: BatchLayout, model: TreeModel) -> Column:
    """Return an array of margins, replacing each feature in turn with the next row's value."""
    read_batch = layout.reader()
    forest = layout.forest(model)

    def predict_batch(*cols: pa.Array) -> pa.Array:
        original = read_batch(*cols[: len(cols) // 2])
        permuted = read_batch(*cols[len(cols) // 2 :])
        margins = np.empty((len(cols[0]), len(original)))
        for index, values in enumerate(permuted):
            margins[:, index] = sum(
                forest([*original[:index], values, *original[index + 1 :]])
            )
        offsets = np.arange(len(margins) + 1, dtype=np.int32) * len(original)
        return pa.ListArray.from_arrays(offsets, margins.ravel())

    return arrow_udf(predict_batch, "array<double>")(
        *layout.columns("own."), *layout.columns("next.")
    )
