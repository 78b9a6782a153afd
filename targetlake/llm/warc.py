"""Web archives: payloads stored once, repeats as revisit records that point to them."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetlake.llm.common import stored

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "headers map<string,string>, payload binary"


def _record_id(page_id: Column) -> Column:
    """A record's name, derived from its page id, so that reruns and revisits agree on it."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("?"))))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(**fields: Column) -> Column:
    """Header lines; a field that is NULL is left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in fields.items()]
    return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines)


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    records_per_file: int = 20_000,
) -> None:
    """Writes one WARC 1.1 record per page to gzip files below ``path``.

    Headers are shuffled by payload digest.  Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id becomes the response; the others
    become revisits without a body.  NULL payloads are empty; blanks and control
    characters in addresses are written as %20.  An empty table gives an archive without records.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        F.regexp_replace(F.col(url), r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    long = rows.filter(F.octet_length("body") >= least_bytes)
    repeated = long.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    records = rows.join(stored(repeated.select("digest", "first_id"), "repeated-payloads"), "digest", "left")

    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("body").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    head = _headers(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=_record_id(F.col("page_id")),
        WARC_Date=F.lit(date),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")),
        WARC_Profile=F.when(revisit, PROFILE),
        WARC_Refers_To=F.when(revisit, _record_id(F.col("first_id"))),
        Page_ID=F.col("page_id").cast("string"),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length(block).cast("string"),
    )
    # A record ends with two line ends, which the text writer adds after each row.
    lines = records.select(F.concat(head, F.lit(CRLF * 2), block).alias("value"))
    lines.write.options(lineSep=CRLF * 2, compression="gzip", maxRecordsPerFile=records_per_file).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of one archive, plain or gzip."""
    raw = io.BytesIO(archive)
    stream = gzip.GzipFile(fileobj=raw) if archive[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip()] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        if headers.get("Content-Type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``: ``headers`` and ``payload``.

    One task reads whole files, so writers bound the file size (``records_per_file``)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.map_(pa.string(), pa.string()), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                headers, payloads, size = [], [], 0
                for head, payload in parse_records(archive.as_py()):
                    headers.append(list(head.items()))
                    payloads.append(payload)
                    size += len(payload)
                    if size > 1 << 23 or len(headers) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(headers, types[0]), pa.array(payloads, types[1])], ["headers", "payload"])
                        headers, payloads, size = [], [], 0
                yield pa.RecordBatch.from_arrays([pa.array(headers, types[0]), pa.array(payloads, types[1])], ["headers", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record with the digest and size of its full payload: ``page_id`` (text),
    ``record_type``, ``payload_bytes``, ``payload_digest`` and, for revisits, ``refers_to``.

    Digests and sizes come from the stored payloads; a revisit takes those of the response
    it refers to.  A revisit whose response is missing keeps NULL in their place."""
    h = lambda name: F.col("headers")[name]
    heads = stored(
        records.select(
            h("Page-ID").alias("page_id"),
            h("WARC-Type").alias("record_type"),
            h("WARC-Record-ID").alias("record_id"),
            h("WARC-Refers-To").alias("target"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        ),
        "archive-headers",
    )
    responses = heads.filter("record_type = 'response'")
    originals = stored(
        responses.join(heads.select(F.col("target").alias("record_id")).distinct(), "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select(F.col("record_id").alias("target"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"),
        "originals",
    )
    revisits = heads.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "target", "left")
    columns = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("string")).select(columns).union(revisits.select(columns))
