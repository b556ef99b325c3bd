"""Export daily drift metrics to a dashboard's SQL database."""

from pyspark.sql import DataFrame

from claimlens.schema import INPUT_TABLES

METRICS_TABLE = "drift_metrics"


def export_metrics(
    metrics: DataFrame, url: str, table: str = METRICS_TABLE
) -> DataFrame:
    """Create or overwrite a JDBC table with ``metrics`` and return the exported rows.

    There is only one row per day, so a single connection and transaction are sufficient.
    """
    export_df = metrics.select(*INPUT_TABLES["drift_log"]).withColumnRenamed(
        "metric_ts", "timestamp"
    )
    export_df.repartition(1).write.jdbc(
        url, table, mode="overwrite", properties={"truncate": "true"}
    )
    return export_df
