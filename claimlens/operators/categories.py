"""Dictionary encoding of categoricals, unseen category detection and per-category claim rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from claimlens.operators.joins import fits_broadcast, lookup_join
from claimlens.operators.running import numbered
from claimlens.operators.value_counts import value_counts
from claimlens.schema import CATEGORICALS, FLAGS, LABEL
from claimlens.sources.scratch import checkpointed


def build_dictionary(policies: DataFrame) -> DataFrame:
    """Return each categorical's values with row counts and zero-based codes in code point order."""
    counts = value_counts(policies, [], CATEGORICALS).filter(
        col("category").isNotNull()
    )
    return numbered(counts, "place", ["feature"], ["category"]).select(
        "feature",
        "category",
        (col("place") - 1).cast("int").alias("code"),
        col("n").alias("n_rows"),
    )


def encode(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each categorical with its dictionary code; unseen values get the next unused code.

    The persisted dictionary is broadcast if it fits. Otherwise the join strategy is chosen per
    feature, so one high-cardinality feature does not force shuffles on the low-cardinality ones.
    """
    cardinalities = dict(dictionary.groupBy("feature").count().collect())
    can_broadcast = fits_broadcast(dictionary)
    for name in CATEGORICALS:
        codes = dictionary.filter(col("feature") == name).selectExpr(
            f"category AS {name}", "code"
        )
        code = when(
            col(name).isNotNull(), coalesce("code", lit(cardinalities.get(name, 0)))
        )
        if can_broadcast:
            rows = rows.join(broadcast(codes), name, "left")
        else:
            rows = lookup_join(rows, codes, name)
        rows = rows.withColumn(name, code).drop("code")
    return rows


def find_unseen_categories(applications: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return categories missing from a persisted ``dictionary``, with their ``batch_day`` range.

    Known values are filtered out first, so only the few unseen ones are shuffled to count
    distinct ids.
    """
    unpivoted_df = applications.unpivot(
        ["application_id", "batch_day"], list(CATEGORICALS), "feature", "category"
    )
    join_keys = ["feature", "category"]
    return (
        unpivoted_df.filter(col("category").isNotNull())
        .join(dictionary, join_keys, "left_anti")
        .groupBy(*join_keys, "batch_day")
        .agg(count_distinct("application_id").alias("n"))
        .groupBy(*join_keys)
        .agg(
            F.sum("n").alias("n_applications"),
            F.min("batch_day").alias("first_day"),
            F.max("batch_day").alias("last_day"),
            count("*").alias("n_days"),
        )
    )


def claim_rates(policies: DataFrame) -> DataFrame:
    """Return the claim rate of every category and flag value in typed, labelled ``policies``."""
    flag_text = when(col("number") == 1, "Yes").when(col("number") == 0, "No")
    category_counts = checkpointed(
        value_counts(policies, [LABEL], CATEGORICALS + FLAGS)
        .groupBy("feature", coalesce("category", flag_text).alias("category"))
        .agg(
            F.sum("n").alias("n_policies"),
            F.sum(col("n") * col(LABEL)).alias("n_claims"),
        )
    )
    overall_rate = category_counts.select(
        F.sum("n_claims") / F.sum("n_policies")
    ).scalar()
    rate = col("n_claims") / col("n_policies")
    return category_counts.withColumns(
        {"claim_rate": rate, "relative_risk": try_divide(rate, overall_rate)}
    )
