"""Builders for small test rows and tables. All policies, IDs and models are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimlens.schema import CATEGORICALS, FLAGS, INPUT_TABLES, NUMERICS, POLICY_COLUMNS
from claimlens.settings import DEFAULTS, Settings, TreeSettings

_TREE_NODE_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "categories": pa.list_(pa.string()),
        "yes_node": pa.int32(),
        "no_node": pa.int32(),
        "missing_node": pa.int32(),
        "leaf": pa.float64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    INPUT_TABLES["model_trees"]["nodes"]: pa.list_(_TREE_NODE_TYPE),
}

HEADER = ",".join(POLICY_COLUMNS)

# Settings for tests that check job behaviour rather than model quality.
FAST_SETTINGS = Settings(
    tune=False,
    n_candidates=2,
    n_folds=2,
    patience=2,
    trees=TreeSettings(n_rounds=2, min_leaf_weight=1),
)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def features(**overrides) -> dict:
    defaults = {**dict.fromkeys(NUMERICS, 1.0), **dict.fromkeys(CATEGORICALS, "a")}
    return {**defaults, **dict.fromkeys(FLAGS, "Yes"), **overrides}


def make_policy(policy_id: str, **overrides) -> dict:
    policy_date = date(2025, 1, 1)
    return {
        "policy_id": policy_id,
        "claim_status": 0,
        "policy_date": policy_date,
        **features(**overrides),
    }


def make_learnable_policies(count: int = 200) -> list[dict]:
    """Build policies where old vehicles, about a quarter of the rows, account for most claims."""
    return [
        make_policy(
            f"B{i}",
            vehicle_age=float(i % 13),
            customer_age=None if i % 7 == 0 else 20.0 + i % 50,
            segment=(None, "", "a", "b")[i % 4],
            claim_status=int((i % 13 >= 10) != (i % 29 == 0)),
            policy_date=date(2024 + i % 14 // 12, 1 + i % 14 % 12, 15),
        )
        for i in range(count)
    ]


def application(application_id: int, day: int = 1, **overrides) -> dict:
    timestamp = datetime(2025, 7, day, 12)
    time_fields = {"submitted_at": timestamp, "received_at": timestamp}
    ids = {"application_id": application_id, "policy_id": f"P{application_id}"}
    return {**ids, **time_fields, **features(**overrides)}


def make_reference_row(row_index: int, **overrides) -> dict:
    base_row = {"row_index": row_index, "claim_status": 0, "predicted_claim_status": 0}
    return {**base_row, **features(**{**dict.fromkeys(FLAGS, 1), **overrides})}


def make_log_entry(log_id: int, day: int = 1, **overrides) -> dict:
    ids = {"log_id": log_id, "application_id": log_id, "policy_id": f"P{log_id}"}
    time_fields = {
        "score_date": date(2025, 7, day),
        "scored_at": datetime(2025, 7, day, 23),
    }
    return {
        **ids,
        **time_fields,
        "model_run_id": "old",
        "predicted_claim_status": 0,
        **overrides,
    }


def outcome(
    outcome_id: int, policy_id: str, reported_at: datetime, claim_status: int = 1
) -> dict:
    ids = {"outcome_id": outcome_id, "policy_id": policy_id}
    return {**ids, "reported_at": reported_at, "claim_status": claim_status}


def version(
    model_version: int, stage: str, model_name: str = DEFAULTS.model_name
) -> dict:
    run_id = (
        f"run{model_version}"
        if model_name == DEFAULTS.model_name
        else f"{model_name}{model_version}"
    )
    return {
        "model_run_id": run_id,
        "model_name": model_name,
        "model_version": model_version,
        "current_stage": stage,
        "source_uri": f"models:/m-{run_id}",
        "experiment_id": "7",
        "created_at": datetime(2025, 1, 1),
    }


def make_precision_metric(run_id: str, value: float, day: int = 1) -> dict:
    metric = {"metric_name": "test_aucpr", "metric_value": value}
    return {"model_run_id": run_id, **metric, "logged_at": datetime(2025, 1, day)}


def make_stump(
    model_version: int, below: float = -2.0, above: float = 2.0
) -> list[dict]:
    """Build a decision stump model that by default predicts a claim if ``vehicle_age >= 10``."""
    branches = {"yes_node": 1, "no_node": 2, "missing_node": 1}
    root = {"node": 0, "feature": "vehicle_age", "threshold": 10.0, **branches}
    leaves = [{"node": 1, "leaf": below}, {"node": 2, "leaf": above}]
    return [
        {
            "model_id": f"m-run{model_version}",
            "tree_no": 0,
            "nodes": [{"node": 0, "leaf": 0.0}],
        },
        {"model_id": f"m-run{model_version}", "tree_no": 1, "nodes": [root, *leaves]},
    ]


def make_production_model_tables() -> dict[str, list[dict]]:
    return {"model_versions": [version(1, "Production")], "model_trees": make_stump(1)}


def make_champion_challenger_tables() -> dict[str, list[dict]]:
    """Build tables for the production stump and a challenger that always predicts a claim."""
    versions = [version(1, "Production"), version(2, "None")]
    return {
        "model_versions": versions,
        "model_trees": make_stump(1) + make_stump(2, below=2.0),
    }


def make_drift_tables(*drift_days: int) -> dict[str, list[dict]]:
    """Build four days of data matching the reference, with only old vehicles on ``drift_days``."""
    ages = [float(age) for age in range(12)]
    applications = [
        application(100 * day + i, day, vehicle_age=12.0 if day in drift_days else age)
        for day in range(1, 5)
        for i, age in enumerate(ages)
    ]
    reference = [make_reference_row(i, vehicle_age=age) for i, age in enumerate(ages)]
    return {
        "applications": applications,
        "reference_rows": reference,
        **make_production_model_tables(),
    }


def make_csv_line(policy_id: str, columns=POLICY_COLUMNS, **overrides: str) -> str:
    row = {**make_policy(policy_id), **overrides}
    return ",".join(str(row[name]) for name in columns)


def make_csv_file_rows(
    file_name: str, lines: list[str], day: int = 1, first_line: int = 1
) -> list[dict]:
    file_metadata = {"file_name": file_name, "delivered_at": datetime(2025, 7, day)}
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line)
    ]
