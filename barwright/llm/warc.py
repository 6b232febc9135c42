"""Indexed WARC archives.

Writing produces a Parquet index with each record's file, offset, length, URL and digest. Readers
filter the index like any other table; the selected records are then sorted by offset, and nearby
records are coalesced into a single byte-range read. Only files without an index, such as crawler
output, need a full scan, and only once.

The index also acts as the commit manifest. Each task attempt writes uniquely named files, and only
attempts that Spark commits are indexed, so files orphaned by a lost executor are never read.
Tasks access files through `pyarrow.fs`, which supports local, HDFS and object-store URIs.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.files import HadoopFileSystem
from barwright.llm.columns import to_valid_utf8
from barwright.llm.warc_format import (
    RESPONSE,
    REVISIT,
    Record,
    serialize_record,
    scan,
    target_uri,
    unpack,
)
from barwright.operators.partitioning import repartition_by_keys
from barwright.workspace import materialize, scratch_folder

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to_record", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_ROW_BATCH_SIZE = 256
_STRIPE_BYTES = 8 << 20
_MAX_GAP_BYTES = 64 << 10
_MAX_READ_BYTES = 2 << 20


class Location(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def coalesce_ranges(
    locations: Iterable[Location],
    gap: int = _MAX_GAP_BYTES,
    most: int = _MAX_READ_BYTES,
) -> Iterator[list[Location]]:
    """Group sorted locations into reads of up to `most` bytes, with gaps of up to `gap` bytes."""
    group: list[Location] = []
    for location in locations:
        if group and (
            location.file != group[0].file
            or location.offset - group[-1].end > gap
            or location.end - group[0].offset > most
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a URI for `pyarrow.fs`, whose only S3 scheme is `s3`."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")


@dataclass(frozen=True)
class WarcArchive:
    """A directory with `.warc.gz` files under `records` and their index under `index`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        compression_level: int = 3,
    ) -> None:
        """Write one record per row (`page_id`, `url`, `html`). The archive must not already exist.

        Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest
        ID is written as a response and the rest as revisits. Rows tied for the largest ID (e.g.
        duplicate rows) are all responses, and null IDs sort lowest. Null HTML becomes an empty
        payload, and a null URL becomes `about:blank`. Empty input produces an empty index. Other
        columns are ignored.
        """
        records_uri = self._records_uri()
        warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (Record(*row) for row in _iter_row_tuples(batches))
            serialized = (
                (record, serialize_record(record, warc_date, compression_level))
                for record in records
            )
            for rows in itertools.batched(
                _write_records(serialized, records_uri, file_bytes), _ROW_BATCH_SIZE
            ):
                yield _to_record_batch(rows, _INDEX_SCHEMA)

        with scratch_folder(self.spark, "payloads") as scratch_dir:
            records = _plan_records(
                pages, revisit_bytes, f"{records_uri} {warc_date}", scratch_dir
            )
            index = records.mapInArrow(write_files, from_arrow_schema(_INDEX_SCHEMA))
            index.write.parquet(f"{self.folder}/index")

    def build_index(self) -> None:
        """Index externally written `.warc.gz` files under `records`, using one task per file.

        Responses and revisits are indexed with their payloads as stored; other record types, such
        as requests and metadata, are skipped. Missing fields, such as the page ID, are null. Raises
        if an index already exists, or if a file is corrupt or not compressed per record.
        """
        records_uri = self._records_uri()

        def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (name,) in _iter_row_tuples(batches):
                fs, root = FileSystem.from_uri(records_uri)
                with fs.open_input_stream(f"{root}/{name}", compression=None) as source:
                    index_rows = (
                        _index_row(record, name, *byte_range)
                        for record, *byte_range in scan(source)
                    )
                    for rows in itertools.batched(index_rows, _ROW_BATCH_SIZE):
                        yield _to_record_batch(rows, _INDEX_SCHEMA)

        file_names = HadoopFileSystem(self.spark).names(f"{self.folder}/records")
        file_rows = [(name,) for name in file_names if name.endswith(".warc.gz")]
        files = self.spark.createDataFrame(file_rows, "file string").repartition(
            max(1, len(file_rows))
        )
        index = files.mapInArrow(scan_files, from_arrow_schema(_INDEX_SCHEMA))
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return one row per record with its metadata, `file`, `offset` and `length`."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read_records(self, selection: DataFrame) -> DataFrame:
        """Read and parse the records for the selected index rows. Raises on corrupt data.

        Reads are partitioned by file and stripe, so many tasks can read one large file in parallel.
        """
        records_uri = self._records_uri()

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = coalesce_ranges(
                Location(*row) for row in _iter_row_tuples(batches)
            )
            for file, file_groups in itertools.groupby(
                groups, lambda group: group[0].file
            ):
                fs, root = FileSystem.from_uri(records_uri)
                with fs.open_input_file(f"{root}/{file}") as source:
                    for group in file_groups:
                        start = group[0].offset
                        data = source.read_at(group[-1].end - start, start)
                        members = (
                            data[location.offset - start : location.end - start]
                            for location in group
                        )
                        yield _to_record_batch(map(unpack, members), _RECORD_SCHEMA)

        stripe_id = F.expr(f"offset DIV {_STRIPE_BYTES}")
        partitioned = repartition_by_keys(
            selection.select(*Location._fields), "file", stripe_id
        )
        sorted_locations = partitioned.sortWithinPartitions("file", "offset")
        return sorted_locations.mapInArrow(
            read_ranges, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(self, where: Column | str = "true") -> DataFrame:
        """Return (page_id, url, record_type, refers_to, payload) for index rows matching `where`.

        A revisit takes the payload of the response it references, whose page ID is `refers_to`.
        That response is fetched once for all of its revisits, whether or not it matches `where`.
        """
        index = self.index()
        is_revisit = F.col("record_type") == REVISIT
        selected = index.where(where)
        referenced_ids = (
            selected.where(is_revisit)
            .selectExpr("refers_to_record AS record_id")
            .distinct()
        )
        referenced_rows = index.join(
            referenced_ids, "record_id", "left_semi"
        ).dropDuplicates(["record_id"])
        originals = self.read_records(referenced_rows).selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", "payload"
        )
        revisits = self.read_records(selected.where(is_revisit)).drop("payload")
        responses = self.read_records(selected.where(~is_revisit))
        pages = responses.unionByName(
            revisits.join(originals, "refers_to_record", "left"),
            allowMissingColumns=True,
        )
        return pages.select("page_id", "url", "record_type", "refers_to", "payload")

    def _records_uri(self) -> str:
        return arrow_uri(
            HadoopFileSystem(self.spark).qualified(f"{self.folder}/records")
        )


def _plan_records(
    pages: DataFrame, revisit_bytes: int, namespace: str, scratch_dir: str
) -> DataFrame:
    """Convert pages to `Record` rows, aggregating only digests to find duplicate payloads."""
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        to_valid_utf8("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = hashed_pages.where(F.length("payload") >= revisit_bytes).groupBy(
        "content"
    )
    payload_counts = by_content.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    originals = materialize(
        payload_counts.where("pages > 1").drop("pages").hint("rebalance"), scratch_dir
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    return hashed_pages.join(originals, "content", "left").select(
        "page_id",
        "url",
        _record_id(namespace, "page_id").alias("record_id"),
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.when(is_revisit, _record_id(namespace, "original")).alias("refers_to_record"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record_id(namespace: str, page_id_col: str) -> Column:
    """Build a name-based UUID from the archive, page ID and content, so revisits can derive it."""
    name = F.concat_ws(" ", F.lit(namespace), F.col(page_id_col), F.hex("content"))
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )


def _write_records(
    serialized: Iterator[tuple[Record, bytes]], uri: str, file_bytes: int
) -> Iterator[tuple]:
    """Write records to new files and yield their index rows. Files stay hidden until complete."""
    for first in serialized:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        temp_path = f"{root}/.{name}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            for record, member in itertools.chain([first], serialized):
                sink.write(member)
                yield _index_row(record, name, offset, len(member))
                offset += len(member)
                if offset >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")


def _index_row(record: Record, file: str, offset: int, length: int) -> tuple:
    return *record._replace(url=target_uri(record.url))[:-1], file, offset, length


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _ROW_BATCH_SIZE).columns)
            )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
