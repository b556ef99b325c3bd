"""Main text extraction from web pages using minimum-cut labelling, without a shuffle.

A block classifier is trained on the pages in the crawl whose markup identifies their content. It
then handles the pages, and parts of pages, whose markup gives no signal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.llm.columns import sanitize_text
from claimlens.llm.page_graph import PRIOR_WEIGHTS, PageGraph
from claimlens.llm.selection import bounded_sample
from claimlens.llm.workers import map_partitions_in_batches, make_chunked_udf

TRAINING_PAGES = 500
TRAINING_BLOCKS_PER_PAGE = 100

_PRIOR_REGULARIZATION = 0.05
_NEWTON_STEPS = 25


def with_main_text(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Add a ``text`` column with each full ``html`` page's content blocks, space-joined in order.

    Character references are decoded and whitespace is collapsed. Null pages, empty pages and pages
    without content yield an empty string. Blocks with equal cost under both labels are excluded.
    Rows are not deduplicated. If ``weights`` is omitted, a classifier is fitted on ``pages``.
    """
    block_weights = fit_block_classifier(pages) if weights is None else weights

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = (
            PageGraph(html).main_text(block_weights) for html in html_batch.to_pylist()
        )
        return pa.array(texts, pa.string())

    main_text_udf = make_chunked_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", main_text_udf(sanitize_text("html")))


def fit_block_classifier(
    pages: DataFrame,
    n_pages: int = TRAINING_PAGES,
    blocks_per_page: int = TRAINING_BLOCKS_PER_PAGE,
) -> np.ndarray:
    """Fit a logistic regression on blocks that the markup labels as content or boilerplate.

    Samples up to ``blocks_per_page`` evenly spaced blocks from each of up to ``n_pages`` pages.
    Weights are regularized towards ``PRIOR_WEIGHTS``, which are returned unchanged if either class
    is missing.
    """

    def generate_examples(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            page = PageGraph(row["html"])
            pairs = zip(page.features().tolist(), page.labels())
            labelled = [{"features": x, "label": y} for x, y in pairs if y is not None]
            yield from labelled[:: len(labelled) // blocks_per_page + 1]

    sampled_pages = bounded_sample(
        pages.select("page_id", "html"), n_pages, "page_id", "html"
    )
    html_df = sampled_pages.select(sanitize_text("html").alias("html"))
    table = map_partitions_in_batches(
        html_df, generate_examples, "features array<double>, label boolean"
    ).toArrow()
    return fit_regularized_weights(
        np.array(table["features"].to_pylist()), table["label"].to_numpy()
    )


def fit_regularized_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the class-balanced log loss with an L2 penalty centred on the prior weights."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    if labels.all() or not labels.any():
        return prior
    sample_weights = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    # The second derivative of the log loss is at most 1/4, so every step lowers the objective.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _PRIOR_REGULARIZATION * np.eye(len(prior))
    weights = prior
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_REGULARIZATION * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights
