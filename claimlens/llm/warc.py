"""Read and write WARC archives with payload deduplication.

Each task streams its own ``.warc.gz`` files to any file system supported by both Hadoop and Arrow.
Spark then commits a manifest listing the files from successful task attempts, so orphan files left
by a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    first,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    when,
)

from claimlens.errors import OutputError
from claimlens.llm.columns import sanitize_text
from claimlens.llm.warc_records import RESPONSE, capture_member, read_captures
from claimlens.llm.workers import map_partitions_in_batches
from claimlens.operators.joins import broadcast_if_small, lookup_join
from claimlens.sources import folders
from claimlens.sources.scratch import staged

MIN_DEDUP_BYTES = 100
ARCHIVE_BYTES = 256 << 20

_MANIFEST = "manifest"
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, record_id string,"
    " refers_to_id string, payload_bytes long, payload_digest string,"
    " archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the smallest
    id (nulls last) is written as a response and the rest as revisit records. Duplicate rows produce
    duplicate records. A null ``html`` becomes an empty payload and a null ``url`` becomes
    ``about:blank``. ``captured_at`` must be in UTC and defaults to the Unix epoch.
    """
    spark = pages.sparkSession
    if folders.exists(spark, output_dir):
        raise OutputError(f"{output_dir} exists already")
    uri = _qualify_path(spark, output_dir)

    def write_partition(captures: Iterator[dict]) -> Iterator[dict]:
        members = map(capture_member, captures)
        for first_member in members:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            _write_archive(
                f"{uri}/{file_name}", chain([first_member], members), archive_bytes
            )
            yield {"name": file_name}

    captures = _deduplicate_payloads(
        _build_captures(pages, captured_at), min_dedup_bytes
    )
    map_partitions_in_batches(captures, write_partition, "name string").write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.gz`` files, one task per file.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the bytes read. A revisit
    inherits these, along with ``payload`` and ``refers_to`` (the original page id), from the
    response it references; they are null if that response is not in the directory. ``archive``,
    ``offset`` and ``length`` give each record's location.
    """
    archives = _list_archives(spark, input_dir)
    partitioned_archives = archives.repartitionByRange(max(archives.count(), 1), "path")
    schema = _RECORD_SCHEMA + (", payload binary" if with_payloads else "")
    return _resolve_revisits(
        staged(map_partitions_in_batches(partitioned_archives, _scan_archives, schema))
    )


def _build_captures(pages: DataFrame, captured_at: Column | None) -> DataFrame:
    timestamp = lit(None) if captured_at is None else captured_at
    date = date_format(timestamp.cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        coalesce(date, lit("1970-01-01T00:00:00Z")).alias("date"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    # Use a name-based UUID so record ids are deterministic across task retries.
    capture_hash = md5(concat_ws(" ", "payload_digest", "date", "page_id", "url"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    record_id = regexp_replace(
        capture_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _deduplicate_payloads(captures: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Turn duplicates into revisits by setting ``refers_to_id`` and nulling their payloads."""
    original_id = F.min(struct(col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    digest_groups = (
        captures.filter(col("payload_bytes") >= min_dedup_bytes)
        .groupBy("payload_digest")
        .agg(original_id.alias("original"), count("*").alias("n"))
    )
    joined = lookup_join(
        captures, digest_groups.filter("n > 1").drop("n"), "payload_digest"
    )
    refers_to_id = nullif(col("original"), col("record_id"))
    response_payload = when(refers_to_id.isNull(), col("payload"))
    return joined.withColumns(
        {"refers_to_id": refers_to_id, "payload": response_payload}
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Arrow requires a percent-encoded URI and the ``s3://`` scheme instead of ``s3a://``.
    """
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _write_archive(uri: str, members: Iterator[bytes], archive_bytes: int) -> None:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_output_stream(path, None, _BUFFER_BYTES) as stream:
        for member in members:
            stream.write(member)
            if stream.tell() >= archive_bytes:
                return


def _list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the archives in the manifest, or all archives if there is none (e.g. external data)."""
    if not folders.exists(spark, f"{input_dir}/{_MANIFEST}"):
        files = spark.read.format("binaryFile").load(
            input_dir, pathGlobFilter="*.warc.gz"
        )
        return files.select("path")
    if not folders.exists(spark, f"{input_dir}/{_MANIFEST}/_SUCCESS"):
        raise OutputError(f"the archives in {input_dir} were never finished")
    manifest = spark.read.schema("name string").parquet(f"{input_dir}/{_MANIFEST}")
    return manifest.select(
        concat(lit(f"{_qualify_path(spark, input_dir)}/"), "name").alias("path")
    )


def _scan_archives(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        file_system, path = _resolve_filesystem(archive["path"])
        with file_system.open_input_stream(path, None, _BUFFER_BYTES) as stream:
            yield from read_captures(stream, archive["path"])


def _resolve_revisits(records: DataFrame) -> DataFrame:
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    referenced_ids = staged(
        records.select(col("refers_to_id").alias("record_id")).dropna().distinct()
    )
    originals = (
        records.filter(col("record_type") == RESPONSE)
        .join(broadcast_if_small(referenced_ids), "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(first(struct("page_id", *payload_cols)).alias("original"))
    )
    resolved_cols = {name: coalesce(name, f"original.{name}") for name in payload_cols}
    joined = lookup_join(records, originals, "refers_to_id").withColumns(resolved_cols)
    return joined.select(*records.columns, col("original.page_id").alias("refers_to"))
