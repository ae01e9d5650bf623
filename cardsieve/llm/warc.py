"""Read and write web archives as seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds ``.warc.zst`` files, in which records are grouped into
independent frames. ``index/`` is a Parquet table that maps each record id to its bundle, its frame
and its offset within that frame. Only indexed bundles belong to the archive, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.llm.arrays import chunk_batches
from cardsieve.llm.rows import deduplicate_by_key, shuffle_partitions
from cardsieve.llm.scratch import ScratchDir
from cardsieve.llm.seekable import FrameReader, FrameWriter
from cardsieve.llm.warc_records import Capture, format_record, parse_records, record_id
from cardsieve.operators.arrow_rows import batches_to_rows

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames roll over at ``frame_bytes`` of records, and bundles at ``bundle_bytes`` on disk.

    Larger frames compress better; smaller ones make single records cheaper to fetch.
    """

    frame_bytes: int = 2**19
    bundle_bytes: int = 2**27
    level: int = 3


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.record_batch(columns, schema)


def _bundle_dir_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the bundle directory's qualified URI, so workers resolve the same path as Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(archive_dir, "bundles")
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toASCIIString()


def _find_revisits(pages: DataFrame, min_bytes: int, scratch: ScratchDir) -> DataFrame:
    """Return pages that duplicate an earlier page's payload, with the original's id and URL."""
    digests = scratch.store(
        pages.where(F.length("payload") >= min_bytes).select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals = scratch.store(
        digests.groupBy("digest")
        .agg(
            F.min("page_id").alias("original_id"),
            F.min_by("url", "page_id").alias("original_url"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    duplicates = (
        digests.drop("url").join(originals, "digest").where("page_id != original_id")
    )
    return scratch.store(duplicates.select("page_id", "original_id", "original_url"))


def _iter_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[list[tuple[int, str, bytes]]]:
    """Yield one list of (page id, record id, serialized record) tuples per frame."""
    frame, size = [], 0
    for capture in map(
        Capture._make, batches_to_rows(chunk_batches(batches, "payload"))
    ):
        identifier = record_id(capture.page_id, capture.url, date)
        record = format_record(capture, identifier, date)
        frame.append((capture.page_id, identifier, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    folder: str, date: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    frames = _iter_frames(batches, date, layout.frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream, layout.level)
            for frame in chain([first_frame], frames):
                frame_index = writer.write(b"".join(record for _, _, record in frame))
                entries, offset = [], 0
                for page_id, identifier, record in frame:
                    entries.append(
                        (page_id, identifier, bundle, frame_index, offset, len(record))
                    )
                    offset += len(record)
                yield _to_record_batch(entries, INDEX_SCHEMA)
                if stream.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    date: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per page to the new directory ``archive_dir`` and return its index.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``date`` is the capture timestamp, such as
    ``2024-01-31T12:00:00Z``. The payload is the UTF-8 HTML, or empty if null. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the smallest id gets a response record and
    the rest get revisit records. Rows are deduplicated by id, and rows without an id are dropped.
    URLs are percent-encoded where needed, and a missing URL becomes ``urn:page:ID``. Records are
    never split, regardless of size. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    payloads = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payloads = payloads.dropna(subset="page_id")
    write_partition = partial(
        _write_bundles, _bundle_dir_uri(spark, archive_dir), date, layout
    )
    with ScratchDir(spark, "revisits") as scratch:
        revisits = _find_revisits(payloads, min_revisit_bytes, scratch)
        captures = payloads.join(revisits.hint("shuffle_hash"), "page_id", "left")
        captures.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of record locations, with the columns of ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read all records, with the columns of ``RECORDS_SCHEMA``. Revisits have a null payload.

    Every payload is verified against its digest, even if ``with_payloads`` is false.
    """
    folder = _bundle_dir_uri(spark, archive_dir)
    schema = (
        RECORDS_SCHEMA
        if with_payloads
        else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("payload"))
    )

    def scan_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder)
        for (bundle,) in batches_to_rows(batches):
            with file_system.open_input_file(f"{path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index in range(len(reader)):
                    yield _to_record_batch(
                        parse_records(reader.read(frame_index)), schema
                    )

    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    repartitioned = bundles.repartition(shuffle_partitions(bundles))
    return repartitioned.mapInArrow(scan_bundles, from_arrow_schema(schema))


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record for each distinct ``record_id``, reading only the required frames."""
    folder = _bundle_dir_uri(record_ids.sparkSession, archive_dir)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder)
        for bundle, bundle_entries in groupby(batches_to_rows(batches), itemgetter(0)):
            with file_system.open_input_file(f"{path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, entries in groupby(bundle_entries, itemgetter(1)):
                    content = reader.read(frame_index)
                    records = b"".join(
                        content[pos : pos + length] for _, _, pos, length in entries
                    )
                    yield _to_record_batch(parse_records(records), RECORDS_SCHEMA)

    return (
        read_index(record_ids.sparkSession, archive_dir)
        .join(record_ids.select("record_id"), "record_id", "left_semi")
        .select("bundle", "frame", "offset", "length")
        .repartition(shuffle_partitions(record_ids), "bundle")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(fetch_partition, from_arrow_schema(RECORDS_SCHEMA))
    )
