"""Web archives: written as WARC files, read back, and assembled into captures.

One visit to a page leaves several records: the request, the response (or a revisit,
which points to an earlier equal response) and metadata.  All but the response name it in
WARC-Concurrent-To.  Assembly joins them into one nested row for each capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "date string, payload_digest string, payload_bytes long, content binary")


def warc_record(kind: Column, record_id: Column, uri: Column, date: Column, block: Column,
                headers: dict[str, Column]) -> Column:
    """The text of one record without its closing blank lines; ``headers`` with a missing value are left out."""
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    return F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", kind), line("WARC-Record-ID", record_id), line("WARC-Date", date),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(uri, r"[\r\n]", "")), F.lit("")),
        *[F.coalesce(line(name, value), F.lit("")) for name, value in headers.items()],
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, payload) with payload_bytes, payload_digest (hex SHA-1) and refers_to.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id is kept
    as the response; the others refer to it.  Smaller payloads aren't compared.
    """
    sized = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn(
        "payload_digest", F.sha1(F.col("payload").cast("binary")))
    repeated = (sized.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("digest"))
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return sized.join(repeated, F.col("payload_digest") == F.col("digest"), "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("original"), F.col("original"))).drop("digest", "original", "copies")


def write_archives(records: DataFrame, path: str, records_per_file: int = 30_000) -> None:
    """Write record texts (column ``record``) as compressed WARC files of bounded length."""
    (records.select("record").write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive as (record_id, ..., content) rows."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        kind, digest, size, content = headers.get("warc-type"), None, None, block
        if kind in ("response", "revisit"):
            http, _, content = block.partition(_END.encode())
            if kind == "response":
                digest, size = hashlib.sha1(content).hexdigest(), len(content)
            else:
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = int(sizes[0]) if sizes else None
        yield (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), headers.get("warc-date"), digest, size, content)


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8_000_000) -> DataFrame:
    """One row for each record of the compressed or plain WARC files under ``path``.

    A response's digest and size are taken from its own payload, a revisit's from its
    headers.  Files are read whole by one task each, and unpacked as a stream.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (field.split() for field in _SCHEMA.split(", "))])
        for batch in batches:
            for file in batch.column(0):
                data = pa.BufferReader(file.as_buffer())
                packed = file.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
                rows, size = [], 0
                for row in _parse(gzip.GzipFile(fileobj=data) if packed else io.BufferedReader(data)):
                    rows.append(row)
                    size += len(row[-1]) + 500
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(records, _SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: capture_id, response, request and metadata.

    Each of the three is a nested record; request and metadata are missing where no record
    names the response as concurrent.  Where several requests (or metadata records) name
    it, the one with the smallest record_id is taken.  Records without an id, or that
    name a response which isn't there, belong to no capture.
    """
    main = records.where(F.col("record_type").isin("response", "revisit") & F.col("record_id").isNotNull())
    captures = main.select(F.col("record_id").alias("capture_id"), F.struct(*records.columns).alias("response"))
    for kind in ("request", "metadata"):
        # These records are short: a few headers each.
        part = (records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
                .groupBy(F.col("concurrent_to").alias("of"))
                .agg(F.min_by(F.struct("record_id", "target_uri", "date", "content"), "record_id").alias(kind)))
        captures = captures.join(part, F.col("capture_id") == F.col("of"), "left").drop("of")
    return captures
