"""Finding benchmark passages in documents by a prefix-filtered set join, with built-in functions.

A window of a benchmark item is a set of shingles with offsets. A document that contains the window
has every one of them, so the prefix that must be joined is a single shingle: the rarest in the
corpus. Its position fixes where the window would start. Candidates that would not fit in the
document are dropped, and the rest are compared word for word.

The benchmark is broadcast as hashes, in blocks of bounded size. The corpus is read twice per block
and its shingles are never shuffled, so a passage that a third of it shares loads no single task.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from claimlens.llm.columns import ascii_lower, document_key, sanitize_text
from claimlens.llm.selection import filter_documents_by_key
from claimlens.operators.joins import lookup_join
from claimlens.sources.scratch import staged

# Every ASCII character but lower-case letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# No window can start here, so each document's one row at this position comes through unmatched.
_BEFORE_TEXT = -1


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as overlap, and how it is searched for.

    Only ``window_words`` bears on the result. ``block_windows`` bounds a broadcast, at about 60
    bytes a window.
    """

    window_words: int = 10
    shingle_words: int = 5
    block_windows: int = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids``.

    A window is any ``window_words`` consecutive words of an item, or all of a shorter item. A word
    is hit if it lies in an occurrence of a window; ASCII case and punctuation do not matter. Null
    and empty texts have no words. Items with a null id hit words but are not listed. Repeated items
    count once, and repeated rows of ``docs`` are each reported.
    """
    windows = staged(_build_benchmark_windows(benchmark, overlap.window_words))
    documents, candidates = _find_candidates(docs, windows, overlap)
    items = windows.groupBy("passage").agg(collect_set("item_id").alias("items"))
    hits = lookup_join(candidates, items, "passage", "inner")
    places = sort_array(collect_set(struct("start", "size")))
    by_document = (
        hits.withColumn("item_id", explode_outer("items"))
        .groupBy("key")
        .agg(
            _count_covered_words(places).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return lookup_join(documents, by_document, "key").select(
        "key.doc_id",
        col("n_words").cast("long"),
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows, repeats included and unchanged, that contain no window of the benchmark."""
    windows = staged(_build_benchmark_windows(benchmark, overlap.window_words))
    _, candidates = _find_candidates(docs, windows, overlap)
    hits = lookup_join(
        candidates, windows.select("passage").distinct(), "passage", "left_semi"
    )
    return filter_documents_by_key(docs, hits.select("key").distinct(), "left_anti")


def _split_words() -> Column:
    return array_remove(split(ascii_lower(sanitize_text()), _SEPARATORS), "").alias(
        "words"
    )


def _extract_passage() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("size")), " ")


def _hash_shingle(position: Column, n_words: Column, longest: int) -> Column:
    """Hash ``n_words`` of the ``words`` from ``position``; the hash skips nulls."""
    parts = (
        when(n_words > step, get("words", position + step)) for step in range(longest)
    )
    return xxhash64(n_words, *parts).alias("shingle")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each ``item_id`` with each distinct ``passage`` that is one of its windows."""
    items = benchmark.select("item_id", _split_words()).filter(size("words") > 0)
    sized = items.withColumn("size", least(size("words"), lit(window_words)))
    starts = explode(sequence(lit(0), size("words") - col("size")))
    windows = sized.withColumn("start", starts).select(
        "item_id", _extract_passage().alias("passage")
    )
    return windows.distinct()


def _find_candidates(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key`` and ``n_words``, and the passages that hash like a window."""
    n_blocks = max(1, math.ceil(windows.count() / overlap.block_windows))
    block = pmod(xxhash64("passage"), lit(n_blocks))
    by_block = [
        staged(_find_block_candidates(docs, windows.filter(block == number), overlap))
        for number in range(n_blocks)
    ]
    documents = by_block[0].filter("passage IS NULL").select("key", "n_words")
    return documents, reduce(DataFrame.union, by_block).dropna(subset="passage")


def _find_block_candidates(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each ``passage`` that hashes like one of ``windows``, and a null one for each row."""
    members = staged(_build_window_shingles(windows, overlap.shingle_words))
    lengths = [row.length for row in members.select("length").distinct().collect()]
    shingles = _build_document_shingles(docs, sorted(lengths) or [1])
    prefixes = staged(_select_rarest_shingles(members, shingles))

    start = col("position") - col("offset")
    fits = (start >= 0) & (start + col("size") <= size("words"))
    candidates = shingles.join(
        broadcast(prefixes), (col("shingle") == col("prefix")) & fits, "left"
    ).withColumn("start", start)
    is_match = when(
        col("window").isNotNull(), xxhash64(_extract_passage()) == col("window")
    )
    found = candidates.filter(is_match | (col("position") == _BEFORE_TEXT))
    passage = when(col("window").isNotNull(), _extract_passage())
    return found.select(
        "key", size("words").alias("n_words"), "start", "size", passage.alias("passage")
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    distinct = windows.select("passage").distinct()
    words = distinct.select(
        xxhash64("passage").alias("window"), split("passage", " ").alias("words")
    )
    sized = words.withColumns(
        {"size": size("words"), "length": least(size("words"), lit(shingle_words))}
    )
    offsets = explode(sequence(lit(0), col("size") - col("length")))
    shingle = _hash_shingle(col("offset"), col("length"), shingle_words)
    return sized.withColumn("offset", offsets).select(
        "window", "size", "length", "offset", shingle
    )


def _build_document_shingles(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per word and shingle length. Within a stage, rows share their document's words."""
    documents = docs.select(document_key().alias("key"), _split_words())
    first = when(col("length") == lengths[0], _BEFORE_TEXT).otherwise(0)
    last = greatest(size("words") - col("length"), lit(0))
    rows = documents.withColumn("length", explode(lit(lengths)))
    rows = rows.withColumn("position", explode(sequence(first, last)))
    shingle = _hash_shingle(col("position"), col("length"), lengths[-1])
    return rows.select("key", "words", "position", shingle)


def _select_rarest_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Order each window's shingles by their counts in the corpus and keep the first as ``prefix``.

    A window with a shingle that the corpus lacks cannot occur and is left out.
    """
    wanted = broadcast(members.select("shingle").distinct())
    counts = (
        shingles.select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    )
    rarity = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    rated = members.join(counts, "shingle", "left")
    rarest = rated.groupBy("window", "size").agg(F.min(rarity).alias("rarest"))
    return rarest.filter("rarest.count > 0").select(
        "window", "size", "rarest.offset", col("rarest.shingle").alias("prefix")
    )


def _count_covered_words(places: Column) -> Column:
    """Count the words in the union of ``places``, which are sorted by start."""

    def progress(total: Column, reached: Column) -> Column:
        return struct(total.alias("total"), reached.alias("reached"))

    def extend(before: Column, place: Column) -> Column:
        end = greatest(place["start"] + place["size"], before["reached"])
        return progress(
            before["total"] + end - greatest(place["start"], before["reached"]), end
        )

    return aggregate(places, progress(lit(0), lit(0)), extend)["total"]
