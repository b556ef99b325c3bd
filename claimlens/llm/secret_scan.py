"""Finding and redacting credentials with built-in functions only, and without a shuffle.

Fixed patterns find the usual shapes. Any other long run of key characters is a candidate, and is
reported if a window sliding over it reaches the Shannon entropy of a random string of its
character class, unless an allow-list explains it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from claimlens.llm.columns import let, cumulative_sums, sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A pattern, and the group at its end that holds the secret if it is long enough."""

    pattern: str
    least_chars: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, and the bits per character from which a window over it looks random."""

    members: str
    window: int
    least_bits: float


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=6,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", least_chars=20),
    "hex": SecretPattern("[0-9a-f]{24,}", least_chars=24),
}
ENTROPY_KIND = "entropy"
KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)

# Hexadecimal, base 32 and base 64; the last alphabet holds the others.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", window=20, least_bits=3.0),
    CharacterClass("A-Z0-9", window=20, least_bits=3.5),
    CharacterClass("A-Za-z0-9+/_-", window=20, least_bits=3.8),
)

# Random-looking strings that are no secrets: numbers, UUIDs, content hashes, words and the paths
# and identifiers made of them, alphabets in order, and placeholders.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)-",
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-]|(?<![A-Za-z0-9])(?:[0-9]++|[A-Z]++|[a-z])(?![A-Za-z0-9]))++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|xxxxxx",
)

_ASCII_CODES = 128


def with_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Positions count code points from 0, and the end is exclusive. An assignment's span runs from its
    name to the end of its value. Spans may overlap; they are ordered by start, then by kind as in
    ``KINDS``. The ``allow_list`` of Java patterns suppresses only entropy findings. A null or empty
    text has no secrets, and repeated rows are each scanned.
    """
    return docs.withColumn(
        "secrets",
        let(sanitize_text(), lambda text: _find_secret_spans(text, allow_list)),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Put one ``placeholder`` for each stretch of ``text`` that secrets cover.

    An assignment loses its value and keeps its name. Every row stays, and a text without secrets,
    null included, is left exactly as it is.
    """

    def redacted(text: Column) -> Column:
        def apply(spans: Column) -> Column:
            return when(
                size(spans) > 0, array_join(_extract_gaps(text, spans), placeholder)
            )

        return let(_find_secret_spans(text, allow_list, values_only=True), apply)

    return docs.withColumn("text", coalesce(let(sanitize_text(), redacted), "text"))


def max_window_entropy(run: Column, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of an ASCII string.

    With c the counts in a window of w, the entropy is log w - sum(c log c) / w. Each step updates
    the counts and that sum for the one character that leaves and the one that enters.
    """

    def weight(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def least_total(codes: Column) -> Column:
        def step(before: Column, place: Column) -> Column:
            counts, leaving, entering = (
                before["counts"],
                codes[place - window],
                codes[place],
            )
            was_leaving = counts[leaving]
            was_entering = counts[entering] - (entering == leaving).cast("int")
            change = weight(was_leaving - 1) - weight(was_leaving)
            change += weight(was_entering + 1) - weight(was_entering)
            counts = _replace_element(counts, leaving, was_leaving - 1)
            counts = let(
                counts, lambda rest: _replace_element(rest, entering, was_entering + 1)
            )
            is_full = place >= 2 * window - 1
            return let(
                before["total"] + change,
                lambda now: state(
                    counts, now, F.least(before["least"], when(is_full, now))
                ),
            )

        padding_only = _replace_element(
            array_repeat(lit(0), _ASCII_CODES), 0, lit(window)
        )
        start = state(padding_only, weight(lit(window)), weight(lit(window)))
        return aggregate(sequence(lit(window), size(codes) - 1), start, step)["least"]

    # The window starts on padding of code 0, so that every step has a character to let go.
    characters = transform(split(run, ""), lambda character: F.ascii(character))
    padded = concat(array_repeat(lit(0), window), characters)
    peak = log2(lit(window)) - let(padded, least_total) / window
    return when(length(run) >= window, peak)


def _replace_element(values: Column, index: Column | int, value: Column) -> Column:
    rest = F.slice(values, index + 2, _ASCII_CODES)
    return concat(F.slice(values, 1, index), array(value), rest)


def _find_secret_spans(
    text: Column, allow_list: Sequence[str], values_only: bool = False
) -> Column:
    found = [_find_pattern_spans(text, kind, values_only) for kind in SECRET_PATTERNS]
    found.append(_find_entropy_spans(text, allow_list))

    def named(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(sort_array(concat(*found)), named)


def _build_span(kind: str, secret: Column, end: Column) -> Column:
    start = end - length(secret)
    rank = lit(KINDS.index(kind))
    return struct(start.alias("start"), rank.alias("rank"), end.alias("end"))


def _find_pattern_spans(text: Column, kind: str, values_only: bool) -> Column:
    shape = SECRET_PATTERNS[kind]

    def value(match: Column) -> Column:
        return regexp_extract(match["text"], shape.pattern, shape.group)

    def span(match: Column) -> Column:
        return _build_span(
            kind, value(match) if values_only else match["text"], match["end"]
        )

    def is_long_enough(match: Column) -> Column:
        return length(value(match)) >= shape.least_chars

    return transform(F.filter(_find_matches(text, shape.pattern), is_long_enough), span)


def _find_entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def runs(within: Column, members: str, least_chars: int) -> Column:
        found = _find_matches(within, f"[{members}]{{{least_chars},}}")
        return F.filter(found, lambda run: ~run["text"].rlike(allowed))

    def in_class(candidate: Column, alphabet: CharacterClass) -> Column:
        start = candidate["end"] - octet_length(candidate["text"])
        random = F.filter(
            runs(candidate["text"], alphabet.members, alphabet.window),
            lambda run: max_window_entropy(run["text"], alphabet.window)
            >= alphabet.least_bits,
        )
        return transform(
            random,
            lambda run: _build_span(ENTROPY_KIND, run["text"], start + run["end"]),
        )

    def in_any_class(candidate: Column) -> Column:
        return array_distinct(
            concat(*(in_class(candidate, c) for c in CHARACTER_CLASSES))
        )

    shortest = min(alphabet.window for alphabet in CHARACTER_CLASSES)
    return flatten(
        transform(runs(text, CHARACTER_CLASSES[-1].members, shortest), in_any_class)
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``text`` and ``end`` of each match. Ends are sums of the lengths of gaps and matches."""

    def located(found: Column) -> Column:
        gaps = when(size(found) > 0, split(text, pattern)).otherwise(found)
        lengths = zip_with(
            F.slice(gaps, 1, size(found)),
            found,
            lambda gap, hit: length(gap) + length(hit),
        )
        return zip_with(
            found,
            cumulative_sums(lengths),
            lambda hit, end: struct(hit.alias("text"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _extract_gaps(text: Column, spans: Column) -> Column:
    """The stretches of ``text`` before, between and after ``spans``, of which there are some.

    With starts and ends sorted apart, text is uncovered exactly where the n-th end comes before
    the next start. It is cut as UTF-32, where finding a position needs no scan.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(spans["start"], array(length(text)))
    bounds = zip_with(
        starts, ends, lambda a, b: struct(a.alias("at"), (b - a).alias("size"))
    )
    gaps = F.filter(
        bounds, lambda gap, n: (gap["size"] > 0) | (n == 0) | (n == size(spans))
    )

    def cut(wide: Column, gap: Column) -> Column:
        # A byte order mark of its own keeps the decoder from taking one that is part of the text.
        part = substring(wide, 4 * gap["at"] + 1, 4 * gap["size"])
        return decode(concat(unhex(lit("0000FEFF")), part), "UTF-32")

    return let(
        encode(text, "UTF-32"), lambda wide: transform(gaps, lambda gap: cut(wide, gap))
    )
