"""Finding licence notices with a trained paragraph classifier; the scan is built-in functions only.

A multinomial logistic regression over the presence of words and word pairs gives every paragraph
a family or ``unknown``. Its temperature and the weight of ``unknown`` are calibrated on held-out
paragraphs. A prediction is confirmed if the paragraph holds most of one of the family's wordings.

The model goes into the plan as constants, so the scan reads each text once and shuffles nothing.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimlens.llm.columns import let, sanitize_text
from claimlens.llm.licence_texts import UNKNOWN, get_licence_templates
from claimlens.llm.selection import bounded_sample
from claimlens.sources.scratch import staged

BACKGROUND_PARAGRAPHS = 3000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_COVERAGE = 0.8

# A blank line, or a line break after a sentence's end; other breaks only wrap the text.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F]+"
# N-grams of these words alone say nothing. Without them most prose need not be scored.
_STOP_WORDS = frozenset(
    "a all an and any are as at be by for in is it not of on or that the this to was with".split()
)
_VARIANTS_PER_TEMPLATE = 8
_WORD_DROPOUT_PERCENT = 10
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier. Its size follows the built-in wordings, never the corpus.

    ``families`` starts with ``unknown``, and ``weights`` has a row per n-gram of ``vocabulary``.
    ``templates`` lists each family's wordings as the numbers of their word pairs.
    """

    families: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[list[int]]]


def fit_licence_model(
    docs: DataFrame, background_paragraphs: int = BACKGROUND_PARAGRAPHS
) -> LicenceModel:
    """Fit on the built-in wordings, with words dropped at random, and on ordinary prose.

    At most ``background_paragraphs`` of ``docs`` that resemble no wording serve as ``unknown``.
    """
    listed = [
        {"family": family, "text": text} for family, text in get_licence_templates()
    ]
    rows = inline(_large_literal(listed, "array<struct<family: string, text: string>>"))
    known = docs.sparkSession.range(1, numPartitions=1).select(rows)
    known = known.withColumn("words", _split_words(col("text")))
    families = [
        UNKNOWN,
        *sorted({family for family, _ in get_licence_templates()} - {UNKNOWN}),
    ]
    vocabulary, templates = _build_vocabulary_and_templates(known)

    word_pairs = [
        [vocabulary[n] for n in pairs] for some in templates.values() for pairs in some
    ]
    examples = _augment_templates(known).union(
        _sample_negative_examples(docs, background_paragraphs, word_pairs)
    )
    label = array_position(lit(families), col("family")) - 1
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    vectors = vectorizer.transform(
        staged(examples.withColumn("label", label)).coalesce(1)
    )
    learner = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.2,
        standardization=False,
        maxIter=50,
    )
    fitted = learner.fit(vectors.filter("NOT is_held_out"))

    held_out = fitted.transform(vectors.filter("is_held_out")).select(
        "rawPrediction", "label"
    )
    logits, labels = map(np.array, zip(*held_out.collect()))
    scale, shifts = calibrate(logits, labels)
    weights = fitted.coefficientMatrix.toArray().T * scale
    intercepts = fitted.interceptVector.toArray() * scale + shifts
    return LicenceModel(families, vocabulary, weights, intercepts, templates)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the scale of all logits and the shift of the first class with the least log loss."""

    def log_loss(candidate: tuple[float, np.ndarray]) -> float:
        moved = logits * candidate[0] + candidate[1]
        return (
            np.logaddexp.reduce(moved, axis=1) - moved[np.arange(len(labels)), labels]
        ).mean()

    shifts = np.outer(np.linspace(-3, 3, 13), np.eye(logits.shape[1])[0])
    return min(
        ((s, shift) for s in np.geomspace(0.25, 4, 17) for shift in shifts),
        key=log_loss,
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    least_probability: float = MIN_PROBABILITY,
    least_template_share: float = MIN_TEMPLATE_COVERAGE,
) -> DataFrame:
    """Report each row's ``doc_id``, its ``notices`` and the sorted ``licences`` that they confirm.

    A notice is a paragraph given a family with at least ``least_probability``; ties go to
    ``unknown``, then to the first name. It holds the ``paragraph`` number from 0, ``family``,
    ``probability``, ``template_share`` and ``is_confirmed``. Null and empty texts have no notices,
    and repeated rows are each reported.
    """

    def judge(paragraph: Column, number: Column) -> Column:
        def with_features(features: Column) -> Column:
            notice = _classify_paragraph(number, features, model, least_template_share)
            return when(F.size(features) > 0, notice)

        return let(
            _extract_features(_split_words(paragraph), model.vocabulary), with_features
        )

    def is_notice(judged: Column) -> Column:
        return (judged["family"] != UNKNOWN) & (
            judged["probability"] >= least_probability
        )

    notices = F.filter(transform(_split_paragraphs(), judge), is_notice)
    confirmed = F.filter("notices", lambda notice: notice["is_confirmed"])["family"]
    return docs.select("doc_id", notices.alias("notices")).select(
        "doc_id", sort_array(array_distinct(confirmed)).alias("licences"), "notices"
    )


def _extract_features(words: Column, vocabulary: list[str]) -> Column:
    """The numbers of the n-grams of ``vocabulary`` in ``words``. Only known words start a pair."""
    first_words = sorted({ngram.split(" ")[0] for ngram in vocabulary})

    def candidates(words: Column) -> Column:
        def starting_at(place: Column) -> Column:
            word = words[place]
            return array(word, concat(word, lit(" "), get(words, place + 1)))

        places = sequence(lit(0), F.size(words))
        starts = F.filter(places, lambda place: get(words, place).isin(first_words))
        return array_distinct(flatten(transform(starts, starting_at)))

    listed = _large_literal(vocabulary, "array<string>")
    present = F.filter(let(words, candidates), lambda ngram: ngram.isin(vocabulary))
    return transform(
        present, lambda ngram: array_position(listed, ngram).cast("int") - 1
    )


def _classify_paragraph(
    number: Column, features: Column, model: LicenceModel, least_share: float
) -> Column:
    """A paragraph's likeliest family, and how well it matches that family's wordings."""
    weights = _large_literal(model.weights.round(5).tolist(), "array<array<double>>")
    by_family = [model.templates.get(family, []) for family in model.families]
    templates = _large_literal(by_family, "array<array<array<int>>>")

    def add(logits: Column, feature: Column) -> Column:
        return zip_with(logits, weights[feature], lambda logit, weight: logit + weight)

    def described(logits: Column) -> Column:
        top = array_max(logits)
        best = array_position(logits, top) - 1
        odds = aggregate(
            logits, lit(0.0), lambda total, logit: total + exp(logit - top)
        )
        share = _max_template_coverage(templates[best], features)
        return struct(
            number.alias("paragraph"),
            lit(model.families)[best].alias("family"),
            (1 / odds).alias("probability"),
            share.alias("template_share"),
            (share >= least_share).alias("is_confirmed"),
        )

    intercepts = _large_literal(model.intercepts.tolist(), "array<double>")
    return let(aggregate(features, intercepts, add), described)


def _split_paragraphs() -> Column:
    return split(sanitize_text(), _PARAGRAPH_BREAK)


def _split_words(text: Column) -> Column:
    spelt_alike = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(spelt_alike, _SEPARATORS), "")


def _extract_ngrams(words: Column) -> Column:
    def with_pairs(words: Column) -> Column:
        followers = F.slice(words, 2, F.size(words))
        return concat(
            words, transform(followers, lambda w, n: concat_ws(" ", words[n], w))
        )

    return let(words, with_pairs)


def _max_template_coverage(templates: Column, present: Column) -> Column:
    """The greatest share of any one template's word pairs that are ``present``."""
    return array_max(
        transform(
            templates, lambda own: F.size(array_intersect(present, own)) / F.size(own)
        )
    )


def _build_vocabulary_and_templates(
    known: DataFrame,
) -> tuple[list[str], dict[str, list[list[int]]]]:
    telling = [
        (
            family,
            {ngram for ngram in ngrams if not _STOP_WORDS.issuperset(ngram.split())},
        )
        for family, ngrams in known.select(
            "family", _extract_ngrams(col("words"))
        ).collect()
    ]
    vocabulary = sorted(set().union(*(ngrams for _, ngrams in telling)))
    numbers = {ngram: number for number, ngram in enumerate(vocabulary)}
    templates: dict[str, list[list[int]]] = {}
    for family, ngrams in telling:
        if family != UNKNOWN:
            templates.setdefault(family, []).append(
                sorted(numbers[n] for n in ngrams if " " in n)
            )
    return vocabulary, templates


def _augment_templates(known: DataFrame) -> DataFrame:
    """Each wording whole, and several times with some words dropped, as examples."""
    variant = col("variant")

    def stays(_: Column, place: Column) -> Column:
        draw = pmod(xxhash64("text", variant, place), lit(100))
        return (variant == 0) | (draw >= _WORD_DROPOUT_PERCENT)

    return known.withColumn(
        "variant", explode(lit(list(range(_VARIANTS_PER_TEMPLATE))))
    ).select(
        "family",
        _extract_ngrams(F.filter("words", stays)).alias("ngrams"),
        (variant % _HOLDOUT_MODULUS == 1).alias("is_held_out"),
    )


def _sample_negative_examples(
    docs: DataFrame, size: int, word_pairs: list[list[str]]
) -> DataFrame:
    """Up to ``size`` paragraphs with under half of any wording, as examples of ``unknown``."""
    some = bounded_sample(docs.select("doc_id", "text"), size, "doc_id", "text")
    draw = xxhash64("text")
    paragraphs = some.select(explode(_split_paragraphs()).alias("text")).distinct()
    drawn = paragraphs.orderBy(draw).limit(size)
    examples = drawn.select(
        lit(UNKNOWN).alias("family"),
        _extract_ngrams(_split_words(col("text"))).alias("ngrams"),
        (pmod(draw, lit(_HOLDOUT_MODULUS)) == 1).alias("is_held_out"),
    )
    templates = _large_literal(word_pairs, "array<array<string>>")
    present = array_intersect(array_distinct(flatten(templates)), col("ngrams"))
    return examples.filter(
        let(present, lambda pairs: _max_template_coverage(templates, pairs)) < 0.5
    )


def _large_literal(values: list, data_type: str) -> Column:
    """A large literal. It travels as one text, which the optimizer parses once."""
    return from_json(lit(json.dumps(values)), data_type)
