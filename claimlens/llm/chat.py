"""Format conversations for training and record the spans used to compute the loss."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimlens.llm.columns import sanitize_text
from claimlens.llm.template_compiler import ChatTemplate, CompiledTemplate, unescape
from claimlens.llm.workers import map_partitions_in_batches
from claimlens.operators.joins import lookup_join
from claimlens.sources.scratch import staged

TAGGED_TURNS = ChatTemplate(
    source="""
        {%- for message in messages -%}
            {{ open }}{{ message.role | escape }}{{ separator }}
            {%- if message.role == trained_role -%}
                {% generation %}{{ message.content | escape }}{% endgeneration %}
            {%- else -%}
                {{ message.content | escape }}
            {%- endif -%}
            {{ close ~ '\\n' }}
        {%- endfor -%}
        {{ open ~ trained_role ~ separator if add_generation_prompt -}}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
    constants={
        "open": "<turn>",
        "separator": "<text>",
        "close": "</turn>",
        "trained_role": "assistant",
        "add_generation_prompt": False,
    },
)
TURNS_PER_PART = 256

_TAGGED_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_FORMATTED_SCHEMA = (
    "first_turn long, text string, loss_spans array<struct<start: long, end: long>>,"
    " is_whole boolean"
)
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = TAGGED_TURNS,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a compiled template.

    A conversation of up to ``part_turns`` turns becomes one row with ``is_whole`` set, containing
    ``conv_id``, ``first_turn`` (0), ``text`` and ``loss_spans`` (code point offsets). Longer ones
    are rendered in parts across tasks; concatenating them by ``first_turn`` gives the full text.

    Turns are sorted by number (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.
    """
    compiled_template = CompiledTemplate(template)

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        blocks = groupby(rows, itemgetter("conv_id", "first", "total"))
        for (conv_id, first_turn, total_turns), block in blocks:
            for part in batched(map(itemgetter("role", "text"), block), part_turns):
                output = compiled_template.render(
                    part, first_turn, total_turns or len(part)
                )
                yield {
                    "conv_id": conv_id,
                    "first_turn": first_turn,
                    "text": "".join(output.parts),
                    "loss_spans": output.loss_spans,
                    "is_whole": total_turns is None,
                }
                first_turn += len(part)

    sorted_df = (
        _assign_blocks(turns_df, part_turns)
        .repartition("conv_id", "first")
        .sortWithinPartitions(
            "conv_id", "first", asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_partitions_in_batches(
        sorted_df,
        render_partition,
        f"{_get_id_column_ddl(turns_df)}, {_FORMATTED_SCHEMA}",
    )


def summarize_formatted(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of ``TAGGED_TURNS`` text to detect data loss.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans.

    Single-row conversations need no shuffle. Hashing is sequential, so the parts of a long one
    are shuffled to a single task and streamed, with only a few in memory at a time.
    """

    def summarize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id} | _summarize_conversation(parts)

    staged_df = staged(formatted_df)
    schema = f"{_get_id_column_ddl(formatted_df)}, {_SUMMARY_SCHEMA}"
    whole_df = staged_df.filter("is_whole")
    parts_df = staged_df.filter("NOT is_whole")
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_partitions_in_batches(whole_df, summarize_partition, schema).union(
        map_partitions_in_batches(sorted_df, summarize_partition, schema)
    )


def _get_id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.select('conv_id').dtypes[0][1]}"


def _assign_blocks(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add the block's turn offset (``first``) and, for long conversations, the ``total`` turns.

    A short conversation is one block. Long ones are range-partitioned in turn order, which keeps
    blocks balanced even with skewed turn numbers. Cumulative row counts give the block offsets.
    """
    keyed_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        struct("conv_id").alias("key"),
    )
    turn_counts_df = keyed_df.groupBy("key").agg(count("*").alias("total"))
    with_total_df = lookup_join(
        keyed_df, turn_counts_df.filter(col("total") > part_turns), "key"
    )
    short_df = with_total_df.filter("total IS NULL").withColumn(
        "first", lit(0).cast("long")
    )

    long_df = staged(
        with_total_df.dropna(subset="total").withColumn(
            "tie", monotonically_increasing_id()
        )
    )
    partitioned_df = long_df.repartitionByRange(
        "key", asc_nulls_last("turn"), "role", "text", "tie"
    )
    block_key = struct("key", spark_partition_id().alias("range"))
    with_block_df = staged(partitioned_df.withColumn("block", block_key))
    block_offset = expr(
        "sum(count) OVER (PARTITION BY block.key ORDER BY block.range) - count"
    )
    offsets_df = (
        with_block_df.groupBy("block")
        .count()
        .select("block", block_offset.alias("first"))
    )
    return short_df.union(
        lookup_join(with_block_df, offsets_df, "block").select(*short_df.columns)
    ).drop("key")


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _TAGGED_TURN.findall(part["text"]):
            n_turns += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
