"""Web archives without repeated payloads.

Pages become WARC 1.1 records.  Headers are grouped by the SHA-1 digest of the payload; one page per
digest keeps its payload in a ``response`` record, the others become short ``revisit`` records that
refer to it.  Reading goes the other way: revisit records are joined to the response with their
digest.  Archives are gzip files written and read by Spark's text source, one record per line with
an empty line as line end, so records are never larger in memory than themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.skew import join_key_values

GAP = "\r\n\r\n"
RECORD_COLUMNS = ("record_id string, record_type string, page_id long, url string, "
                  "payload_digest string, refers_to_id string, payload binary")


def choose_originals(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``original_id`` to (page_id, url, html).

    ``original_id`` is the page whose response a page revisits: of pages with equal payloads of at
    least ``min_bytes`` bytes the one with the largest id, and null for that page itself, for unique
    and for smaller ones.  A null html is an empty payload.  Pages with a null id are always stored
    whole.
    """
    marked = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumns({
        "payload_digest": F.sha1("html"), "payload_bytes": F.octet_length("html").cast("long")})
    copies = (marked.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
              .groupBy("payload_digest").agg(F.max("page_id").alias("_last"),
                                             F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
              .where("_last <> _first").drop("_first").checkpoint(eager=True))
    # The pages of a much-copied payload are dealt to many tasks.
    return (join_key_values(marked, copies, ["payload_digest"], "_copies", ["page_id"])
            .withColumn("original_id", F.when(F.col("page_id") < F.col("_last"), F.col("_last")))
            .drop("_last"))


def _record_id(page_id: Column, url: Column) -> Column:
    h = F.md5(F.concat_ws("|", page_id.cast("string"), url))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write the pages of ``choose_originals`` as gzipped archives into the new folder ``path``.

    ``date`` (ISO 8601, UTC) is the time of writing that every fresh header carries.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20")
    revisit = F.col("original_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))),
        field("WARC-Date", F.lit(date)),
        F.when(url != "", field("WARC-Target-URI", url)).otherwise(""),
        F.when(F.col("page_id").isNotNull(), field("Page-ID", F.col("page_id").cast("string")))
        .otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To-Page", F.col("original_id").cast("string")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")))
    (pages.select(F.concat(header, F.lit(GAP), block).alias("value"))
     .write.option("lineSep", GAP).option("compression", "gzip").text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a byte stream that was cut at each empty line."""
    gap = GAP.encode()
    piece = next(pieces, None)
    while piece is not None:
        head = piece.lstrip(b"\r\n")
        rest = b""
        if head.startswith(b"WARC/"):
            lines = head.decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            length, block, size = int(fields.get("content-length", 0)), [], 0
            while size < length + len(gap) and (part := next(pieces, None)) is not None:
                block += [part, gap]
                size += len(part) + len(gap)
            whole = b"".join(block)
            rest = whole[length + len(gap):].removesuffix(gap)  # the next header, if cut late
            yield fields, whole[:length]
        piece = rest or next(pieces, None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped archives under ``path`` with its payload.

    A gzip file is read by one task from start to end, so the pieces arrive in order.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for f, block in parse_records(bytes(x) for b in batches for x in b["value"]):
            payload = block.partition(GAP.encode())[2]
            page = f.get("page-id")
            digest = re.sub("^sha1:", "", f.get("warc-payload-digest", ""))
            rows.append((f.get("warc-record-id"), f.get("warc-type"), page and int(page),
                         f.get("warc-target-uri"), digest, f.get("warc-refers-to-page"), payload))
            size += len(payload)
            if size > 8_000_000 or len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    text = spark.read.option("lineSep", GAP).text(path).select(F.col("value").cast("binary"))
    return text.mapInPandas(records, RECORD_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records, each with the size and digest of its full payload.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page whose
    response holds a revisit's payload.  Digests and sizes of responses are taken from the payload
    as read; a revisit whose response is missing has null there.
    """
    heads = records.select(
        "page_id", "record_type", F.col("payload_digest").alias("_said"),
        F.when(F.col("record_type") != "revisit", F.sha1("payload")).alias("_digest"),
        F.octet_length("payload").cast("long").alias("_bytes")).checkpoint(eager=True)
    wanted = heads.where("record_type = 'revisit'").select("_said").distinct()
    originals = (heads.where("record_type <> 'revisit'").join(wanted, "_said", "left_semi")
                 .groupBy("_said").agg(F.max("page_id").alias("_page"), F.max("_digest").alias(
                     "_original"), F.max("_bytes").alias("_size")))
    whole = heads.where("record_type <> 'revisit'").select(
        "page_id", F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = heads.where("record_type = 'revisit'").join(originals, "_said", "left").select(
        "page_id", F.col("_size").alias("payload_bytes"), F.col("_original").alias(
            "payload_digest"), "record_type", F.col("_page").alias("refers_to"))
    return whole.unionByName(again)
