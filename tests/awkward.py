"""Generate small versions of all input tables with many edge cases.

All data is synthetic, including the deliberately corrupted text. The data is skewed: a third of
the rows share one policy or are duplicates of one row. Timestamp ties are intentional.
"""

import math
import random
from datetime import date, datetime, timedelta

from claimlens.schema import CATEGORICALS, FEATURES, FLAGS, NUMERICS, POLICY_COLUMNS
from tests.builders import (
    HEADER,
    make_csv_file_rows,
    make_csv_line,
    make_precision_metric,
    version,
)

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        " a",
        "A",
        "NA",
        "null",
        "#x",
        "\\N",
        "${env:HOME}",
        "it's",
        "back\\slash\\",
    ),
    *(
        '"',
        '""',
        'say "hi", twice',
        "a,b",
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "tab\t",
    ),
    *("café", "café", "Ａ", "\U0001d407", "long " * 2000),
)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

_INVALID_FLAGS = (None, "yes", " Yes", "1", "")
_LABELS = (0, 0, 0, 0, 0, 0, 1, 1, 1, None, -1, 2)
_DAYS = [date(2025, 6, 30) + timedelta(n) for n in (0, 1, 2, 3, 5, 6, 16, 31, 32, 33)]
_INVALID_DAY = _DAYS[2]
_BLANK_DAY = _DAYS[3]
_RISKY_DAY = _DAYS[6]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    applications = _generate_applications(rng)
    scoring_log = _generate_scoring_log(rng, applications)
    return {
        "policy_book": _generate_policy_book(rng),
        "policy_csv_lines": _generate_csv_lines(rng),
        "applications": applications,
        "claim_outcomes": _generate_claim_outcomes(rng, scoring_log),
        "reference_rows": _generate_reference_rows(rng),
        "scoring_log": scoring_log,
        "run_scores": _generate_run_scores(rng),
        "cv_scores": _generate_cv_scores(rng),
        "model_versions": _generate_model_versions(),
        "model_trees": _generate_model_trees(rng),
        "run_metrics": _generate_run_metrics(),
        "drift_log": _generate_drift_log(rng),
    }


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, edge_cases: tuple, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_features(rng: random.Random) -> dict:
    row = {
        name: _maybe_inject_edge_case(
            rng, 0.1, NON_FINITE_VALUES, float(rng.randint(-1, i))
        )
        for i, name in enumerate(NUMERICS)
    }
    row["subscription_length"] = _maybe_inject_edge_case(
        rng, 0.1, (0.0, -0.0, 1e6, None), rng.random()
    )
    row["vehicle_age"] = _maybe_inject_edge_case(
        rng, 0.1, NON_FINITE_VALUES, rng.randint(0, 22) / 2
    )
    row["width"] = 0.1
    for name in CATEGORICALS:
        row[name] = _maybe_inject_edge_case(
            rng, 0.2, (None, *EDGE_CASE_STRINGS), rng.choice("aab")
        )
    row["region_code"] = _maybe_inject_edge_case(rng, 0.2, (None, "", "b", "B"), "a")
    row["fuel_type"], row["steering_type"] = rng.choice("abcd"), "only"
    row |= {name: rng.choice(("Yes", "No")) for name in FLAGS}
    row["is_ecw"] = "Yes"
    return row


def _inject_invalid_flags(rng: random.Random, row: dict) -> dict:
    flag = rng.choice(FLAGS)
    return {**row, flag: _maybe_inject_edge_case(rng, 0.1, _INVALID_FLAGS, row[flag])}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random, day: date) -> datetime:
    offset = rng.choice((0, 6 * 3600, 6 * 3600, 86_399.999999))
    return datetime(day.year, day.month, day.day) + timedelta(seconds=offset)


def _generate_policy_id(rng: random.Random) -> str | None:
    policy_id = _maybe_inject_edge_case(
        rng, 0.1, (None, "", "p1", "P1 "), f"P{rng.randrange(300)}"
    )
    return _maybe_inject_edge_case(rng, 1 / 3, ("P0",), policy_id)


def _generate_policy_book(rng: random.Random) -> list[dict]:
    dates = (None, date(2024, 1, 1), date(2025, 7, 31), date(2025, 8, 1))
    return [
        {
            "policy_id": policy_id,
            **_inject_invalid_flags(rng, _generate_features(rng)),
            "claim_status": rng.choice(_LABELS),
            "policy_date": rng.choice(dates),
        }
        for policy_id in (*EDGE_CASE_STRINGS, *(f"P{n}" for n in range(0, 400, 2)))
    ]


def _generate_applications(rng: random.Random) -> list[dict]:
    delays = (0, -0.5, 60, 86_400, 86_400.999999, 86_401, 300_000)
    rows = []
    for application_id in range(-5, 300):
        day = rng.choice(_DAYS)
        received_at = _generate_timestamp(rng, day)
        submitted_at = received_at - timedelta(seconds=rng.choice(delays))
        row = {
            "application_id": application_id,
            "policy_id": _generate_policy_id(rng),
            "submitted_at": _maybe_inject_edge_case(rng, 0.1, (None,), submitted_at),
            "received_at": received_at,
            **_inject_invalid_flags(rng, _generate_features(rng)),
        }
        row |= {
            _INVALID_DAY: {"is_tpms": None},
            _BLANK_DAY: {"length": math.nan, "segment": None, "model": "new"},
            _RISKY_DAY: {"vehicle_age": 30.0, "width": 0.2, "region_code": "new"},
        }.get(day, {})
        rows.append(row)
    return _inject_duplicates(rng, rows)


def _generate_reference_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_index in range(1300):
        row = _generate_features(rng)
        row |= {name: int(row[name] == "Yes") for name in FLAGS}
        row["is_esc"] = _maybe_inject_edge_case(rng, 0.02, (2, -1), row["is_esc"])
        row |= {"gross_weight": None, "max_power": None}
        label = _maybe_inject_edge_case(rng, 0.05, (-1, 2), int(rng.random() < 0.2))
        labels = {
            "claim_status": label,
            "predicted_claim_status": rng.choice((0, 1, 2)),
        }
        rows.append({"row_index": row_index, **row, **labels})
    return rows


def _generate_scoring_log(rng: random.Random, applications: list[dict]) -> list[dict]:
    scored_rows = [row for row in applications if row["received_at"].date() != _DAYS[4]]
    scored_rows = rng.sample(scored_rows, 250) + [
        r for r in scored_rows if r["received_at"].date() == _DAYS[0]
    ]
    rows = [
        {
            "log_id": log_id,
            "application_id": _maybe_inject_edge_case(
                rng, 0.02, (9999,), row["application_id"]
            ),
            "policy_id": _maybe_inject_edge_case(rng, 0.05, (None,), row["policy_id"]),
            "score_date": _maybe_inject_edge_case(
                rng, 0.1, _DAYS, row["received_at"].date()
            ),
            "scored_at": _generate_timestamp(rng, rng.choice(_DAYS)),
            "model_run_id": rng.choice(("run1", "run3", "RUN3", "never registered")),
            "predicted_claim_status": rng.choice(_LABELS),
        }
        for log_id, row in enumerate(scored_rows)
    ]
    return _inject_duplicates(rng, rows)


def _generate_claim_outcomes(rng: random.Random, scoring_log: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    month = timedelta(days=30)
    delays = (
        -microsecond,
        timedelta(),
        timedelta(days=2),
        month,
        month + microsecond,
        3 * month,
    )
    rows = [
        {
            "outcome_id": outcome_id,
            "policy_id": _maybe_inject_edge_case(
                rng, 0.05, ("unknown",), entry["policy_id"]
            ),
            "claim_status": rng.choice(_LABELS),
            "reported_at": entry["scored_at"] + rng.choice(delays),
        }
        for outcome_id, entry in enumerate(rng.sample(scoring_log, 200))
    ]
    return _inject_duplicates(rng, rows)


def _scores(rng: random.Random, n_rows: int, decimals: int) -> list[dict]:
    edge_cases = (*NON_FINITE_VALUES, -0.1, 1.1, 0.0, -0.0, 1.0, 0.5, 0.35, 0.55)
    return [
        {
            "policy_id": f"P{rng.randrange(50)}",
            "claim_status": rng.choice(_LABELS),
            "score": _maybe_inject_edge_case(
                rng, 0.3, edge_cases, round(rng.random(), decimals)
            ),
        }
        for _ in range(n_rows)
    ]


def _generate_run_scores(rng: random.Random) -> list[dict]:
    runs = {
        "fine": (6, {}),
        "coarse": (1, {}),
        "flat": (1, {"score": 0.5}),
        "no claims": (2, {"claim_status": 0}),
        "all claims": (2, {"claim_status": 1}),
        "unusable": (2, {"score": None}),
    }
    return [
        {"model_run_id": run_id, "split_name": split, **row, **overrides}
        for run_id, (decimals, overrides) in runs.items()
        for split in ("train", "test", "Test")
        for row in _scores(rng, 80, decimals)
    ]


def _generate_cv_scores(rng: random.Random) -> list[dict]:
    tied_folds = [_scores(rng, 30, 2) for _ in range(6)]
    perfect_folds = [[{"policy_id": "P0", "claim_status": 1, "score": 0.9}]] * 4
    unlabelled_folds = [[{"policy_id": "P0", "claim_status": None, "score": 0.9}]]
    searches = {
        "tied": [perfect_folds, tied_folds, tied_folds, unlabelled_folds],
        "no winner": [perfect_folds],
    }
    return [
        {"search_run_id": search_run_id, "candidate": candidate, "fold": fold, **row}
        for search_run_id, candidates in searches.items()
        for candidate, folds in enumerate(candidates)
        for fold, rows in enumerate(folds)
        for row in rows
    ]


def _generate_model_versions() -> list[dict]:
    stages = ("Production", "None", "Production", "Staging", "None", "Archived")
    challenged_models = ("tie", "nan", "silent", "Silent")
    return [
        *(
            version(model_version, stage)
            for model_version, stage in enumerate(stages, 1)
        ),
        *(version(1, "Production", name) for name in (*challenged_models, "settled")),
        *(version(2, "None", name) for name in (*challenged_models, "first")),
    ]


def _generate_run_metrics() -> list[dict]:
    precision_entries = [
        *[("run3", 0.9, 1), ("run3", 0.3, 2), ("run5", math.nan, 2), ("run5", 0.4, 2)],
        *[("tie1", 0.5, 1), ("tie2", 0.5, 1), ("tie2", 0.5, 1)],
        *[("nan1", 0.1, 1), ("nan1", math.nan, 2), ("nan2", 0.9, 1)],
        *[("silent1", 0.2, 1), ("Silent2", 0.2, 1)],
    ]
    train_metric = {
        **make_precision_metric("silent2", 0.9),
        "metric_name": "train_aucpr",
    }
    return [
        train_metric,
        *(make_precision_metric(*entry) for entry in precision_entries),
    ]


def _generate_model_trees(rng: random.Random) -> list[dict]:
    def build_subtree(nodes: list[dict], depth: int) -> int:
        node = {"node": len(nodes)}
        nodes.append(node)
        if depth == 0:
            node["leaf"] = rng.randint(-4, 4) / 8
            return node["node"]
        node["feature"] = rng.choice(FEATURES)
        if node["feature"] in CATEGORICALS:
            node["categories"] = rng.sample(
                ("a", "b", *EDGE_CASE_STRINGS), rng.choice((0, 2, 15))
            )
        else:
            node["threshold"] = rng.choice((0.0, 0.5, 1.0))
        node["yes_node"], node["no_node"] = build_subtree(
            nodes, depth - 1
        ), build_subtree(nodes, depth - 1)
        branch = rng.choice(("yes_node", "no_node", "own"))
        node["missing_node"] = (
            node[branch] if branch in node else build_subtree(nodes, 0)
        )
        return node["node"]

    vehicle_age_stump = [
        {"node": 0, "feature": "vehicle_age", "threshold": 10.5}
        | {"yes_node": 1, "no_node": 2, "missing_node": 1},
        {"node": 1, "leaf": 0.0},
        {"node": 2, "leaf": 8.0},
    ]
    rows = []
    for run_id, n_trees in (("run3", 8), ("run5", 30)):
        trees = [[{"node": 0, "leaf": -1.5}], vehicle_age_stump]
        for _ in range(n_trees):
            trees.append([])
            build_subtree(trees[-1], 2)
        rows += [
            {"model_id": f"m-{run_id}", "tree_no": 2 * i, "nodes": nodes[::-1]}
            for i, nodes in enumerate(trees)
        ]
    return rows[::-1]


def _generate_drift_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "metric_ts": _generate_timestamp(
                rng, date(2025, 7, 4) - timedelta(rng.randrange(45))
            ),
            "prediction_drift": _maybe_inject_edge_case(
                rng, 0.3, (*NON_FINITE_VALUES, 0.5), rng.random() / 2
            ),
            "num_drifted_columns": _maybe_inject_edge_case(
                rng, 0.3, (None,), rng.randrange(6)
            ),
            "share_missing_values": _maybe_inject_edge_case(
                rng, 0.6, NON_FINITE_VALUES, rng.randrange(3) / 8
            ),
        }
        for _ in range(120)
    ]
    return _inject_duplicates(rng, rows)


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    numeric_fields = (
        *(
            "1",
            "-1.",
            "+.5",
            "1e3",
            "1E-400",
            "007",
            '"2.5"',
            "",
            '""',
            "NA",
            '"N/A"',
            "NaN",
        ),
        *(
            "1e400",
            "inf",
            "Infinity",
            "nan",
            "1d",
            "0x10",
            " 1",
            "1 ",
            ".",
            "e3",
            "1\r",
            "١",
        ),
    )
    single_line_strings = [text for text in EDGE_CASE_STRINGS if "\n" not in text]
    malformed_fields = ('a"b', '"open', '"a"b', '"a" ', ' "a"', '"a""')
    reversed_columns = POLICY_COLUMNS[::-1]

    def generate_lines(columns: tuple[str, ...]) -> list[str]:
        cases = [
            *({"length": text} for text in numeric_fields),
            *({"segment": quote_field(text)} for text in single_line_strings),
            *({"model": text} for text in malformed_fields),
            *(
                {"claim_status": text}
                for text in ("1", '"1"', "", "null", "2", "1.0", " 1", "01")
            ),
            *({"is_esc": text} for text in ('"No"', "no", "", "NA")),
            {"vehicle_age": "x", "width": "y", "is_esc": "z", "claim_status": "9"},
            {"is_esc": "x", "is_ecw": "y", "claim_status": "9"},
        ]
        lines = [
            make_csv_line(f"P{rng.randrange(40)}", columns, **overrides)
            for overrides in cases
        ]
        missing_id_lines = [
            make_csv_line(text, columns, length="x") for text in ("", "NA", '""')
        ]
        return [
            *lines,
            *missing_id_lines,
            "",
            " ",
            lines[0],
            lines[0][:-9],
            lines[0] + ",",
            HEADER,
        ]

    base_lines = generate_lines(POLICY_COLUMNS)
    return [
        *make_csv_file_rows("a.csv", [HEADER, *base_lines], day=2),
        *make_csv_file_rows(
            "B ü/%=.csv",
            [
                ",".join(map(quote_field, reversed_columns)),
                *generate_lines(reversed_columns),
            ],
            day=2,
        ),
        *make_csv_file_rows("z.csv", [HEADER, *generate_lines(POLICY_COLUMNS)], day=1),
        *make_csv_file_rows("", [HEADER]),
        *make_csv_file_rows(
            "no_first_line.csv", [HEADER, *base_lines[:3]], first_line=2
        ),
        *make_csv_file_rows("empty_header.csv", ["", "x", *base_lines[:3]]),
        *make_csv_file_rows("broken_header.csv", [HEADER + '"', *base_lines[:3]]),
        *make_csv_file_rows(
            "doubled.csv", [HEADER + ",width,,is_new,", base_lines[0] + ",x,1,1,"]
        ),
        *make_csv_file_rows(
            "misspelt.csv", [HEADER.replace("segment", " Segment"), *base_lines[:30]]
        ),
    ]
