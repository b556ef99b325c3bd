"""Tests for the licence classifier on held-out text. All notices are synthetic."""

import numpy as np
import pytest

from claimlens.llm.licences import calibrate, fit_licence_model, scan_licences
from claimlens.sources.scratch import staged
from tests.llm.texts import EDGE_CASE_TEXTS, prose

HELD_OUT_LICENCE_TEXTS = {
    "Our widget library is released under the MIT licence, see the docs.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0, like the rest.": "Apache",
    "You may share it by the GNU General Public License.": "GPL",
    "Covered by the GNU Lesser General Public License.": "LGPL",
    "Servers fall under the GNU Affero General Public License.": "AGPL",
    "Photos: Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "See the Mozilla Public License for details.": "MPL",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
}
NON_LICENCE_TEXTS = [
    "Er kam mit dem Zug und mit viel Gepäck.",
    "The public library is free and open to all.",
    "He was released under supervision and lost his license.",
    "Apache helicopters were seen over the commons.",
]


@pytest.fixture(scope="module")
def model(documents):
    background_texts = [*map(prose, range(20)), None, "Released under the MIT License."]
    return fit_licence_model(documents(background_texts))


def run_licence_scan(documents, model, texts, **options):
    return scan_licences(documents(texts, **options), model).orderBy("doc_id").collect()


def test_classifies_held_out_notices_and_ignores_non_licence_text(documents, model):
    results = run_licence_scan(
        documents, model, [*HELD_OUT_LICENCE_TEXTS, *NON_LICENCE_TEXTS]
    )
    families = [[notice.family for notice in row.notices] for row in results]
    assert families == [[family] for family in HELD_OUT_LICENCE_TEXTS.values()] + [
        []
    ] * len(NON_LICENCE_TEXTS)


def test_confirms_prediction_only_on_close_text_match(documents, model, either_spark):
    text = (
        "Some prose.\nReleased under the MIT License.\nSee the Mozilla Public License."
    )
    rows = [{"doc_id": None, "text": text}] * 2
    first, second = run_licence_scan(
        documents, model, rows, session=either_spark, extra=["key", "notices"]
    )
    assert first == second and first.licences == ["MIT"]
    assert [(n.family, n.is_confirmed) for n in first.notices] == [
        ("MIT", True),
        ("MPL", False),
    ]
    assert first.notices[0].paragraph + 1 == first.notices[1].paragraph


def test_ignores_edge_case_texts_and_detects_notice_at_end_of_long_text(
    documents, model
):
    *edge_case_rows, long_text_row = run_licence_scan(
        documents,
        model,
        [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]}\n\nAll rights reserved."],
    )
    assert all(row.licences == row.notices == [] for row in edge_case_rows)
    assert long_text_row.licences == ["proprietary"]


def test_scan_avoids_shuffle_and_parses_model_once(documents, model, capsys):
    scan_licences(staged(documents(["text"])), model).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and "from_json" not in plan
    )


def test_calibration_recovers_temperature_and_unknown_class_bias():
    rng = np.random.default_rng(1)
    true_logits = rng.normal(size=(5_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    scale, biases = calibrate(2 * (true_logits - [1, 0, 0]), labels)
    assert (scale, *biases) == pytest.approx((0.5, 1, 0, 0))
