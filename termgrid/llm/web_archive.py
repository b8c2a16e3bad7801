"""Deduplicated WARC archives of web pages.

Pages are grouped by the digest of their payload.  The first page of a group is
written as a response; the others become revisit records, which refer to it and
hold no payload.  Reading joins revisits to their originals again.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.shared import table
from termgrid.session import new_output_dir

MIN_SHARED_BYTES = 100
LINE = "\r\n"
RECORD_END = LINE + LINE
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:%s>"


def _record(refers_to: Column, payload: Column) -> Column:
    """A record with fresh headers, without the line breaks that end it."""
    revisit = refers_to.isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(payload))
    name = F.coalesce(F.col("id").cast("string"), F.lit("none"))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.format_string(RECORD_ID, name)),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.format_string(f"WARC-Refers-To: {RECORD_ID}", refers_to.cast("string"))),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(RECORD_END), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    pages_per_file: int = 20_000,
) -> None:
    """Write one WARC record for each row of ``pages`` to gzipped files in ``path``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is a response and the others are revisits; smaller payloads are always
    responses.  A null payload counts as empty, and a null address is left out.
    A page without an id is a response, and none refers to it.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Only headers move here; counts are combined before the shuffle.
    heads = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("id", "digest").where("id is not null")
    firsts = heads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
    revisits = heads.join(firsts.where("refers_to < last").drop("last"), "digest").where("id > refers_to")
    revisits = revisits.select("id", "refers_to").distinct()
    records = rows.join(revisits, "id", "left").select(_record(F.col("refers_to"), F.col("payload")).alias("value"))
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", pages_per_file).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data, at, rows = gzip.decompress(content.as_py()), 0, []
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                lines = data[at:end].decode().split(LINE)[1:]
                head = dict(line.split(": ", 1) for line in lines)
                stop = end + 4 + int(head["Content-Length"])
                body = data[end + 4 : stop].split(b"\r\n\r\n", 1)[1]
                rows.append(
                    (
                        head["WARC-Record-ID"],
                        head["WARC-Type"],
                        head.get("WARC-Target-URI"),
                        head.get("WARC-Refers-To"),
                        head["WARC-Payload-Digest"].removeprefix("sha256:"),
                        None if head["WARC-Type"] == "revisit" else body,
                    )
                )
                at = stop + 4
                if len(rows) == 500 or at >= len(data):
                    names = ("record_id", "record_type", "url", "refers_to", "payload_digest")
                    *heads, bodies = zip(*rows, strict=True)
                    yield pa.record_batch(
                        {n: pa.array(c, pa.string()) for n, c in zip(names, heads, strict=True)}
                        | {"payload": pa.array(bodies, pa.binary())}
                    )
                    rows = []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in ``path``, as stored: (record_id, record_type, url,
    refers_to, payload_digest, payload), without payload for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(path).select("content")
    return files.mapInArrow(
        _parse,
        "record_id string, record_type string, url string, refers_to string, payload_digest string, payload binary",
    )


def page_id(record_id: Column) -> Column:
    """The page's id in a record's id."""
    return F.regexp_extract(record_id, r":(-?\d+)>$", 1).try_cast("long")


def run_web_archive(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archive the ``pages`` table, and list every page as the archives have it,
    with the size of its full payload."""
    path = output_dir or new_output_dir(spark, "web_archive")
    write_archives(table(spark, source_dir, "pages"), path)
    records = read_archives(spark, path).select(
        page_id(F.col("record_id")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        "payload_digest",
        "record_type",
        page_id(F.col("refers_to")).alias("refers_to"),
    )
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("own_bytes").alias("first_bytes")
    )
    return records.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
