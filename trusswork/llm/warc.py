"""Write pages to WARC archives, make the archives seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
:func:`normalise_archives` decompresses it once, rewrites each record as a separate gzip member and
lists the members in a sidecar index. :func:`read_archives` then uses that index to partition the read.

Tasks stream files through Arrow's file systems, keeping one record in memory at a time. A file only
appears at its final path once it is complete, and a retried task writes to the same path.
"""

from __future__ import annotations

import gzip
import io
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trusswork.llm.frames import quoted_col, string_column
from trusswork.llm.kernels.warc_format import (
    WarcRecord,
    open_file,
    payload_digest,
    publishing,
    read_records,
)
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import snapshot
from trusswork.sources.folders import Folder

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_BATCH_BYTES = 8 * 1024 * 1024

_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "damage": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per row to a new folder, as one gzip stream per partition, and return a manifest.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id is written
    as a response record, and its duplicates as revisit records that refer to it. Payloads are not truncated.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and URLs are percent-encoded
    as needed. Rows that tie for the smallest id are all written as responses. A null id sorts last and
    is omitted from the record. Empty input produces an empty folder. Other columns are ignored.
    """
    hashed_df = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(string_column(url_col)).alias("url"),
        F.coalesce(string_column(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_df.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        _create_output_folder(pages.sparkSession, folder),
        warc_date,
        level,
    )
    joined_df = lookup_join(hashed_df, originals, ["content"], "left")
    return snapshot(joined_df.mapInArrow(write_fn, from_arrow_schema(_MANIFEST_SCHEMA)))


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to the new folder ``target``, with one gzip member per record.

    Source member boundaries are ignored, and records are copied byte for byte. Each archive gets a sidecar
    index with one JSON line per record: its offset, length, id, type and URL. Returns one row per archive
    with its ``path``, record count (``records``) and any error message (``damage``). A corrupt archive
    fails the job unless ``salvage`` is set, in which case the records before the corruption are kept. An
    empty source archive produces an empty output archive.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    paths = snapshot(files.select("path"))
    normalise_fn = partial(
        _normalise_files, _create_output_folder(spark, target), level, salvage
    )
    partitioned_paths = paths.repartition(max(1, paths.row_count))
    return snapshot(
        partitioned_paths.mapInArrow(normalise_fn, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a normalised folder into one DataFrame."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    index: DataFrame | None = None,
    split_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Read all records in a normalised folder, or only those listed in ``index`` if given.

    For a response, ``payload_bytes`` and ``payload_digest`` (Base32-encoded SHA-1) are computed from its
    ``payload``. A revisit has no payload: it reports the original's size and digest, and the original's
    page id in ``refers_to``. ``split_bytes`` is the target number of compressed bytes per task.
    """
    entries = (read_index(spark, folder) if index is None else index).select(
        "archive", "offset", "length"
    )
    entries = snapshot(entries, archived=F.sum("length"))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        (entries.metrics["archived"] or 0) // split_bytes,
    )
    splits = entries.repartitionByRange(
        num_tasks, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return splits.mapInArrow(
        partial(_read_members, Folder(spark, folder).uri),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _create_output_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{folder.uri} exists already")
    folder.create()
    return folder.uri


def _write_partition(
    folder: str, moment: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    record_count = 0
    with publishing(path) as archive:
        for record_count, page in enumerate(itertools.chain([first_page], pages), 1):
            archive.write(
                compressor.compress(bytes(_build_page_record(moment, **page)))
            )
        archive.write(compressor.flush())
    yield pa.RecordBatch.from_pylist(
        [{"path": path, "records": record_count}], _MANIFEST_SCHEMA
    )


def _build_page_record(
    moment: str,
    content: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> WarcRecord:
    def make_record_id(page_key: int | str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{moment} {page_key} {content.hex()}').urn}>"

    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": moment,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original_id in (None, page_id):
        return WarcRecord.of(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original_id,
    }
    return WarcRecord.of(fields | revisit_fields, http_header)


def _normalise_files(
    folder: str, level: int, salvage: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        name = posixpath.basename(source)
        manifest_row = {"path": f"{folder}/{name}", "records": 0}
        # The archive is published first, so an index never references a missing file.
        with publishing(manifest_row["path"] + INDEX_SUFFIX) as index, publishing(
            manifest_row["path"]
        ) as archive:
            try:
                for entry in _rewrite_archive(source, archive, level):
                    index.write(f"{json.dumps({'archive': name, **entry})}\n".encode())
                    manifest_row["records"] += 1
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not salvage:
                    raise ValueError(
                        f"{source} is damaged after {manifest_row['records']} records"
                    ) from error
                manifest_row["damage"] = str(error)
        yield pa.RecordBatch.from_pylist([manifest_row], _MANIFEST_SCHEMA)


def _rewrite_archive(
    source: str, archive: pa.NativeFile, level: int
) -> Iterator[dict[str, Any]]:
    """Copy each record of ``source`` to ``archive`` as a separate gzip member and yield its index entry."""
    offset = 0
    with open_file(source) as compressed, gzip.GzipFile(
        fileobj=compressed, mode="rb"
    ) as decompressed:
        for record in read_records(decompressed):
            member = gzip.compress(bytes(record), level, mtime=0)
            archive.write(member)
            yield {"offset": offset, "length": len(member), **_identity_fields(record)}
            offset += len(member)


def _read_members(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for name, members in itertools.groupby(entries, lambda entry: entry["archive"]):
        with open_file(f"{folder}/{name}") as archive:
            for member in members:
                decompressed = gzip.decompress(
                    archive.read_at(member["length"], member["offset"])
                )
                (record,) = read_records(io.BytesIO(decompressed))
                rows.append(
                    {**member, **_identity_fields(record), **_content_fields(record)}
                )
                buffered_bytes += len(decompressed)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _identity_fields(record: WarcRecord) -> dict[str, str | None]:
    column_to_field = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {
        column: record.fields.get(field) for column, field in column_to_field.items()
    }


def _content_fields(record: WarcRecord) -> dict[str, Any]:
    http_headers, payload = record.http_message()
    page_ids = {
        "page_id": _parse_int(record.fields.get("page-id")),
        "refers_to": _parse_int(record.fields.get("refers-to-page-id")),
    }
    if record.fields.get("warc-type") == "revisit":
        digest = (
            record.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        return page_ids | {
            "payload_bytes": _parse_int(http_headers.get("content-length")),
            "payload_digest": digest,
        }
    digest = payload_digest(payload)
    return page_ids | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
