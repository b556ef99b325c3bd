"""Policy feature definitions and input table schemas.

By default, features are declared rather than inferred: a single non-numeric value in a numeric
column would otherwise silently turn it into a categorical feature.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimlens.errors import SchemaError

Schema = Mapping[str, str]

# The feature columns of a motor policy, by role.
NUMERICS = (
    "subscription_length",
    "vehicle_age",
    "customer_age",
    "region_density",
    "airbags",
    "displacement",
    "cylinder",
    "turning_radius",
    "length",
    "width",
    "gross_weight",
    "ncap_rating",
)
CATEGORICALS = (
    "region_code",
    "segment",
    "model",
    "fuel_type",
    "max_torque",
    "max_power",
    "engine_type",
    "rear_brakes_type",
    "transmission_type",
    "steering_type",
)
FLAGS = (
    "is_esc",
    "is_adjustable_steering",
    "is_tpms",
    "is_parking_sensors",
    "is_parking_camera",
    "is_front_fog_lights",
    "is_rear_window_wiper",
    "is_rear_window_washer",
    "is_rear_window_defogger",
    "is_brake_assist",
    "is_power_door_locks",
    "is_central_locking",
    "is_power_steering",
    "is_driver_seat_height_adjustable",
    "is_day_night_rear_view_mirror",
    "is_ecw",
    "is_speed_alert",
)

LABEL = "claim_status"
PREDICTION = "predicted_claim_status"

NUMERIC = "numeric"
FLAG = "flag"
CATEGORICAL = "categorical"
TYPE_BY_ROLE = {NUMERIC: "double", FLAG: "smallint", CATEGORICAL: "string"}

# Non-feature columns: IDs, dates and columns added by the jobs.
RESERVED_NAMES = frozenset(
    f"""application_id bad_column batch_day batch_id draw_no fold group_size is_reference margin
    model_run_id month_start origin output_name policy_date policy_id probability received_at
    row_index score_date scored_at split_name submitted_at {LABEL} {PREDICTION}""".split()
)

FEATURES = NUMERICS + FLAGS + CATEGORICALS
QUICK_FEATURES = NUMERICS + CATEGORICALS
POLICY_COLUMNS = ("policy_id", *FEATURES, LABEL)

RAW_FEATURES: Schema = {
    **dict.fromkeys(NUMERICS, "double"),
    **dict.fromkeys(CATEGORICALS + FLAGS, "string"),
}
TYPED_FEATURES: Schema = {
    **dict.fromkeys(NUMERICS, "double"),
    **dict.fromkeys(FLAGS, "smallint"),
    **dict.fromkeys(CATEGORICALS, "string"),
}
TYPED_POLICY: Schema = {"policy_id": "string", **TYPED_FEATURES, LABEL: "int"}

INPUT_TABLES: Mapping[str, Schema] = {
    "policy_book": {
        "policy_id": "string",
        **RAW_FEATURES,
        LABEL: "int",
        "policy_date": "date",
    },
    "policy_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "delivered_at": "timestamp_ntz",
    },
    "applications": {
        "application_id": "bigint",
        "policy_id": "string",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **RAW_FEATURES,
    },
    "claim_outcomes": {
        "outcome_id": "bigint",
        "policy_id": "string",
        LABEL: "int",
        "reported_at": "timestamp_ntz",
    },
    "reference_rows": {
        "row_index": "bigint",
        **TYPED_FEATURES,
        LABEL: "int",
        PREDICTION: "int",
    },
    "scoring_log": {
        "log_id": "bigint",
        "application_id": "bigint",
        "policy_id": "string",
        "score_date": "date",
        "scored_at": "timestamp_ntz",
        "model_run_id": "string",
        PREDICTION: "int",
    },
    "run_scores": {
        "model_run_id": "string",
        "policy_id": "string",
        "split_name": "string",
        LABEL: "int",
        "score": "double",
    },
    "cv_scores": {
        "search_run_id": "string",
        "candidate": "int",
        "fold": "int",
        "policy_id": "string",
        LABEL: "int",
        "score": "double",
    },
    "model_versions": {
        "model_run_id": "string",
        "model_name": "string",
        "model_version": "bigint",
        "current_stage": "string",
        "source_uri": "string",
        "experiment_id": "string",
        "created_at": "timestamp_ntz",
        "version_note": "string",
    },
    "model_trees": {
        "model_id": "string",
        "tree_no": "bigint",
        "nodes": (
            "array<struct<node:int,feature:string,threshold:double,categories:array<string>,"
            "yes_node:int,no_node:int,missing_node:int,leaf:double>>"
        ),
    },
    "run_metrics": {
        "model_run_id": "string",
        "metric_name": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
    "drift_log": {
        "metric_ts": "timestamp_ntz",
        "prediction_drift": "double",
        "num_drifted_columns": "int",
        "share_missing_values": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def validate_schema(df: DataFrame, schema: Schema, source: str) -> None:
    """Check ``df`` against ``schema``; raise ``SchemaError`` listing missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"{name} is absent"
        )
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{source} does not match its schema: {'; '.join(errors)}")


def infer_feature_role(name: str, data_type: str) -> str:
    """Infer a feature's role: flag for ``is_*``, categorical for other strings, else numeric."""
    if name.startswith("is_"):
        return FLAG
    return CATEGORICAL if data_type == "string" else NUMERIC


def typed_features(schema: Schema) -> Schema:
    """Map the features in ``schema`` to their target types, ordered numeric, flag, categorical."""
    return {
        name: target_type
        for role, target_type in TYPE_BY_ROLE.items()
        for name, data_type in schema.items()
        if name not in RESERVED_NAMES and infer_feature_role(name, data_type) == role
    }


def get_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return the feature column names in ``df``; quick-mode tables have no flags."""
    return tuple(typed_features(dict(df.dtypes)))


def get_features_by_role(df: DataFrame, role: str) -> Schema:
    """Return the features in ``df`` with the given role, mapped to their current data types."""
    dtypes = dict(df.dtypes)
    return {
        name: dtypes[name]
        for name in get_feature_names(df)
        if infer_feature_role(name, dtypes[name]) == role
    }


def policy_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the training columns: the policy ID, the features in ``df`` and the label."""
    return ("policy_id", *get_feature_names(df), LABEL)
