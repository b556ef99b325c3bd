"""Input schema validation, output tables and the shared scratch folder."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error

from claimlens.errors import SchemaError, SettingsError
from claimlens.schema import INPUT_TABLES
from claimlens.sources import scratch
from claimlens.sources.database import export_metrics
from claimlens.sources.inputs import read_table, records_to_dataframe
from claimlens.sources.tables import (
    AppendTable,
    CsvTable,
    PartitionedTable,
    VersionedTable,
)
from tests.awkward import EDGE_CASE_STRINGS
from tests.by_hand import values

SCHEMA = {"id": "int", "note": "string", "day": "date"}
MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)
FRIDAY = date(2025, 7, 11)


def with_failing_column(df):
    return df.repartition(2).withColumn("note", raise_error("lost"))


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    columns = ("timestamp_ntz'2025-07-01' AS metric_ts", "'high' AS prediction_drift")
    spark.range(1).selectExpr(*columns).write.parquet(
        str(tmp_path / "drift_log.parquet")
    )
    with pytest.raises(
        SchemaError, match="drift is string, not double; num_drifted_columns is ab"
    ):
        read_table(spark, str(tmp_path), "drift_log")


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.publish(table.frame({"id": 1}, {"id": 2}))
    with pytest.raises(Exception, match="lost"):
        table.publish(with_failing_column(table.frame({"id": 3})))
    assert values(table.read(), "id") == [1, 2]
    assert values(
        table.replace_where(col("id") == 2, table.frame({"id": 4})), "id"
    ) == [1, 4]


def test_appends_are_atomic_and_can_skip_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(table.frame({"id": 1}))
    with pytest.raises(Exception, match="lost"):
        table.append(with_failing_column(table.frame({"id": 2})))
    table.append_new(table.frame({"id": 1}, {"id": 3}), "id")
    assert values(table.read(), "id") == [1, 3]


@pytest.mark.parametrize("kind", [PartitionedTable, CsvTable])
def test_replace_overwrites_only_target_partitions(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"), SCHEMA, ("day",))
    days = (MONDAY, TUESDAY, FRIDAY)
    table.replace(table.frame(*({"id": i, "day": day} for i, day in enumerate(days))))
    target_partitions_df = table.frame({"day": MONDAY}, {"day": TUESDAY})
    table.replace(table.frame({"id": 7, "day": MONDAY}), target_partitions_df)
    assert values(table.read(), "id", "day") == [(2, FRIDAY), (7, MONDAY)]
    assert values(table.read([MONDAY, date(2000, 1, 1)]), "id", "day") == [(7, MONDAY)]


def test_reads_partitions_with_edge_case_values(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ("note",))
    notes = ("runs:/a b", "../up", "50%", "*", "{a,b}", "007")
    table.replace(
        table.frame(*({"id": i, "note": note} for i, note in enumerate(notes)))
    )
    assert [values(table.read([note]), "note") for note in notes] == [
        [note] for note in notes
    ]


def test_csv_table_round_trips_edge_case_strings(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path / "table"), SCHEMA, ("day",))
    notes = list(enumerate((None, *EDGE_CASE_STRINGS)))
    table.replace(
        table.frame(*({"id": i, "note": note, "day": MONDAY} for i, note in notes))
    )
    assert values(table.read(), "id", "note") == notes


def test_intermediate_results_use_configured_shared_folder(spark):
    folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(folder in path for path in scratch.staged(spark.range(3)).inputFiles())
    assert folder in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.ensure_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_exports_metrics_over_jdbc_with_dashboard_columns(spark, monkeypatch):
    jdbc_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args, **kwargs: jdbc_calls.append(args)
    )
    metrics_df = records_to_dataframe(
        spark, [], {**INPUT_TABLES["drift_log"], "n_rows": "bigint"}
    )
    exported_df = export_metrics(metrics_df, "jdbc:example:dashboard")
    assert jdbc_calls == [("jdbc:example:dashboard", "drift_metrics")]
    assert (
        exported_df.columns[0] == "timestamp"
        and exported_df.columns[1:] == metrics_df.columns[1:4]
    )
