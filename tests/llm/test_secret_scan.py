"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from claimlens.llm.columns import cumulative_sums
from claimlens.llm.secret_scan import max_window_entropy, redact_secrets, with_secrets
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS

HEX = "9f3b7c1e5a8d2046f7c9b1d3"
RANDOM = "q8ZrT2vLx9KmW4pYb7Nc1HsJ"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP7Q" * 2


def run_secret_scan(docs_df, **options):
    rows = with_secrets(docs_df, **options).orderBy("doc_id").collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def test_pattern_findings_match_reference_regexes(documents):
    rng = random.Random(1)
    keywords = ["token", "API_KEY", "ſecret", "secret"]
    fragments = [
        *keywords,
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "😀",
        "AKIA",
        HEX,
        FAKE_AWS_ACCESS_KEY,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "secret: token: abcdefg",
        FAKE_AWS_ACCESS_KEY[:-1],
        HEX[:-1],
    ]
    texts.append("é token=abcdef " * 3_000)
    for spans, text in zip(
        run_secret_scan(documents(texts, extra=["secrets"])), texts, strict=True
    ):
        assert [
            span for span in spans if span[0] != "entropy"
        ] == brute_force.find_secrets_by_pattern(text)


def test_reports_full_assignment_span_when_value_meets_min_length(documents):
    findings = run_secret_scan(
        documents([f'😀 token = "{HEX}"', "password: abcde", "Passwd=abcdef"])
    )
    pattern_spans = [
        [span for span in spans if span[0] != "entropy"] for spans in findings
    ]
    assert pattern_spans == [
        [("assign", 2, 35), ("hex", 11, 35)],
        [],
        [("assign", 0, 13)],
    ]


def test_cumulative_sums_carry_across_block_boundaries(spark):
    sizes = [0, 1, 127, 128, 129, 256, 50_000]
    numbers = F.slice(sequence(lit(0), col("size")), 2, col("size"))
    sizes_df = spark.range(1).select(explode(lit(sizes)).alias("size"))
    actual = dict(sizes_df.select("size", cumulative_sums(numbers)).collect())
    assert actual == {size: list(accumulate(range(1, size + 1))) for size in sizes}


def test_incremental_entropy_matches_brute_force(documents):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(RANDOM[:k], k=rng.randint(8, 60))) for k in range(1, 25)
    ]
    entropy_df = documents([*texts, "short"]).select(
        "text", max_window_entropy(col("text"), 8)
    )
    expected = {text: brute_force.compute_max_window_entropy(text, 8) for text in texts}
    assert dict(entropy_df.collect()) == pytest.approx(
        expected | {"short": None}, abs=1e-9
    )


def test_flags_high_entropy_strings_unless_allowlisted(documents):
    non_secrets = [
        "3f2b8c1e-9a4d-4e67-b5c0-7d1f6a2e8b93",
        f"sha256-{RANDOM}",
        f"EXAMPLE{RANDOM}",
        "docs/QuickBrownFox/jumps_over-2031",
        "abcdefghijklmnopqrstuvwxyz0123",
        "3141-5926/5358_9793+2384-6270",
        "z1" * 30,
    ]
    findings = run_secret_scan(
        documents([f"😀 {RANDOM}.", "z" * 40 + RANDOM, "9F3B7C1E5A" * 2, *non_secrets])
    )
    assert findings[:3] == [
        [("entropy", 2, 26)],
        [("entropy", 0, 64)],
        [("entropy", 0, 20)],
    ]
    assert findings[3:] == [[]] * len(non_secrets)
    custom_allowlist_findings = run_secret_scan(
        documents([f"EXAMPLE{RANDOM}", RANDOM]), allow_list=["^q8"]
    )
    assert custom_allowlist_findings == [[("entropy", 0, 31)], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents):
    expected_redactions = {
        f'\ufeff😀 token = "{HEX}.{FAKE_AWS_ACCESS_KEY}"': '\ufeff😀 token = "[SECRET]"',
        f"{HEX}\ufeffé {RANDOM}": "[SECRET]\ufeffé [SECRET]",
        f"{HEX} and\x00 {HEX}\n": "[SECRET] and\x00 [SECRET]\n",
        FAKE_AWS_ACCESS_KEY: "[SECRET]",
    }
    clean_texts = [
        text
        for text in EDGE_CASE_TEXTS
        if not brute_force.find_secrets_by_pattern(text)
    ]
    results = (
        redact_secrets(documents([*expected_redactions, *clean_texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        *expected_redactions.values(),
        *clean_texts,
    ]
