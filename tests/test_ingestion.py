"""Tests for CSV ingestion, typed parsing and merging. The malformed lines are synthetic."""

import csv
import gzip
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from claimlens.errors import RejectedInputError
from claimlens.functions.csv_text import split_fields, parse_text_sql
from claimlens.jobs import ingest
from claimlens.operators.categories import encode
from claimlens.operators.csv_lines import infer_roles
from claimlens.schema import INPUT_TABLES
from claimlens.sources.csv_files import read_csv_lines
from claimlens.sources.inputs import records_to_dataframe
from tests.builders import HEADER, make_csv_file_rows, make_csv_line, make_policy
from tests.by_hand import values
from tests.faults import stopped_at


def make_csv_lines_df(spark, *files):
    return records_to_dataframe(spark, sum(files, []), INPUT_TABLES["policy_csv_lines"])


def test_split_fields_matches_csv_module_for_all_short_lines(spark):
    def parse_fields(line):
        unquoted_text = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
        return None if '"' in unquoted_text else next(csv.reader([line]))

    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    df = records_to_dataframe(
        spark, ({"line": line} for line in lines), {"line": "string"}
    )
    split_df = df.withColumn("fields", split_fields(col("line")))
    parse_expr = f"transform(fields, field -> {parse_text_sql('field')})"
    assert dict(values(split_df, "line", parse_expr)) == {
        line: parse_fields(line) for line in lines
    }


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "header",
        *(f"line {line_no}" * (line_no % 3) for line_no in range(2, 500)),
    ]
    (tmp_path / "a+b c.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / ".partial.csv").write_text("not a delivery")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    actual = values(
        read_csv_lines(session, str(tmp_path)), "file_name", "line_no", "line_text"
    )
    assert actual == [
        ("a+b c.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]


def test_every_visible_file_is_loaded_or_fails_strict_mode(
    spark, make_workspace, tmp_path
):
    input_dir = tmp_path / "in box"
    content = "\n".join([HEADER, make_csv_line("P1")])
    (input_dir / "late").mkdir(parents=True)
    for name in ("a.csv", "B.CSV", "late/a.csv"):
        (input_dir / name).write_text(content)
    (input_dir / "c.csv.gz").write_bytes(gzip.compress(content.encode()))
    (input_dir / "notes.txt").write_text("not a delivery")
    lines_df = read_csv_lines(spark, str(input_dir))
    accepted_counts = values(
        ingest.ingest_deliveries(make_workspace(), lines_df), "file_name", "n_accepted"
    )
    assert dict(accepted_counts) == {
        "a.csv": 1,
        "B.CSV": 1,
        "late/a.csv": 1,
        "c.csv.gz": 1,
        "notes.txt": 0,
    }
    with pytest.raises(RejectedInputError, match="notes.txt"):
        ingest.ingest_deliveries(make_workspace(strict=True), lines_df)
    assert set(
        values(read_csv_lines(spark, str(input_dir / "late/a.csv")), "file_name")
    ) == {"a.csv"}


def test_infers_role_for_every_column_even_without_valid_lines(spark):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows("alone", ["policy_id,width"]),
        make_csv_file_rows("cut", ["a,b", "1"]),
        make_csv_file_rows("mixed", ["a,b", "1,NA", "2e3,wide"]),
        make_csv_file_rows("unreadable", ['a"', "1"]),
    )
    assert values(
        infer_roles(lines_df), "file_name", "column_name", "n_values", "column_role"
    ) == [
        ("alone", "policy_id", 0, "id"),
        ("alone", "width", 0, "numeric"),
        ("cut", "a", 0, "numeric"),
        ("cut", "b", 0, "numeric"),
        ("mixed", "a", 2, "numeric"),
        ("mixed", "b", 1, "categorical"),
    ]


def test_invalid_flags_are_quarantined_or_fail_strict_mode(make_workspace):
    policy_rows = [
        make_policy("good"),
        make_policy("padded", is_tpms=" Yes"),
        make_policy("blank", is_ecw=None),
    ]
    workspace = make_workspace({"policy_book": policy_rows})
    assert values(ingest.load_policies(workspace), "policy_id") == ["good"]
    quarantined = values(
        workspace.policies.quarantine.read(), "policy_id", "bad_column"
    )
    assert quarantined == [("blank", "is_ecw"), ("padded", "is_tpms")]
    with pytest.raises(RejectedInputError, match="2 policies.*padded is_tpms"):
        ingest.load_policies(make_workspace(strict=True))


def test_strict_mode_reports_invalid_headers_and_loads_nothing(spark, make_workspace):
    workspace = make_workspace(strict=True)
    line = make_csv_line("P1")
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows("a.csv", [HEADER, line]),
        make_csv_file_rows("b.csv", ["id", line]),
    )
    with pytest.raises(RejectedInputError, match="1 files have a wrong header.*b.csv"):
        ingest.validate_delivery_headers(workspace, lines_df)
    with pytest.raises(RejectedInputError, match="b.csv 2 bad_header"):
        ingest.ingest_deliveries(workspace, lines_df)
    assert workspace.policies.delivered.read().isEmpty()


def test_corrected_file_replaces_original_delivery(spark, make_workspace):
    workspace = make_workspace()
    other_rows = make_csv_file_rows("other.csv", [HEADER, make_csv_line("P0")])
    malformed_rows = make_csv_file_rows(
        "a.csv", [HEADER, make_csv_line("P1"), make_csv_line("P2", width="wide")]
    )
    corrected_rows = make_csv_file_rows(
        "a.csv", [HEADER, make_csv_line("P1"), make_csv_line("P2")], day=2
    )
    summary_df = ingest.ingest_deliveries(
        workspace, make_csv_lines_df(spark, other_rows, malformed_rows)
    )
    assert values(summary_df, "n_accepted", "n_rejected") == [(1, 0), (1, 1)]
    ingest.ingest_deliveries(workspace, make_csv_lines_df(spark, corrected_rows))
    assert values(workspace.policies.delivered.read(), "policy_id") == [
        "P0",
        "P1",
        "P2",
    ]
    assert workspace.policies.rejected_lines.read().isEmpty()


def test_merge_is_order_independent_idempotent_and_recoverable(spark, make_workspace):
    def make_delivery(day, *policy_ids):
        lines = [make_csv_line(policy_id, width=str(day)) for policy_id in policy_ids]
        return make_csv_lines_df(
            spark, make_csv_file_rows(f"{day}.csv", [HEADER, *lines], day)
        )

    workspace = make_workspace(
        {"policy_book": [make_policy("A"), make_policy("B"), make_policy("C")]}
    )
    ingest.merge_deliveries(workspace, make_delivery(3, "A", "new"))
    with stopped_at("history"):
        ingest.merge_deliveries(workspace, make_delivery(2, "A", "B", "new"))
    assert values(workspace.policy_book(), "width") == [1, 1, 3, 3]
    ingest.merge_deliveries(workspace, make_delivery(2, "A", "B", "new"))
    merged_df = ingest.merge_deliveries(workspace, make_delivery(3, "A", "new"))
    assert values(merged_df, "policy_id", "width", "change_kind") == [
        ("A", 3, "replaced"),
        ("B", 2, "replaced"),
        ("C", 1, "kept"),
        ("new", 3, "inserted"),
    ]


def test_stored_category_codes_are_stable_as_history_grows(make_workspace):
    policy_rows = [make_policy("1", segment="m"), make_policy("2", segment="z")]
    ingest.store_category_codes(make_workspace({"policy_book": policy_rows}))
    updated_workspace = make_workspace(
        {
            "policy_book": [
                *policy_rows,
                make_policy("3"),
                make_policy("4", segment=None),
            ]
        }
    )
    encoded_df = encode(
        updated_workspace.policy_book(),
        ingest.get_or_create_category_codes(updated_workspace),
    )
    assert values(encoded_df, "policy_id", "segment") == [
        ("1", 0),
        ("2", 1),
        ("3", 2),
        ("4", None),
    ]
