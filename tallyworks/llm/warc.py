"""Write web captures as WARC archives, read archives, and assemble each capture's records."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import materialize, shared_dir

#: Equal payloads from this size on are stored once; later captures refer to the one response.
REVISIT_BYTES = 1000
END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
          "payload_digest string, http_head string, payload binary, block string")


def _record_id(kind: str, key: str) -> Column:
    code = F.md5(F.concat_ws(" ", F.lit(kind), F.col(key).cast("string")))
    parts = [F.substring(code, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(block: Column, **fields: Column | str) -> Column:
    named = [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value)
             for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *named, length), F.lit(END * 2), block)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a request, a response or revisit, and a metadata record for each page, as gzip files.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest id
    is the response and the others are revisits of it. A null payload is empty, a null address is
    ``urn:unknown``. Ids must not repeat. ``path`` must not exist yet.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("page"), F.coalesce(F.col(url_col), F.lit("urn:unknown")).alias("url"),
                         html.alias("html"), F.sha1(html).alias("digest"))
    shared = (pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page").alias("stored"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    pages = pages.join(shared, "digest", "left")
    again = F.coalesce(F.col("page") != F.col("stored"), F.lit(False))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.octet_length("html").cast("string"), F.lit(END * 2))
    uri = F.regexp_replace("url", r"\s", "%20")
    common = {"Target_URI": uri, "Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    own, digest = _record_id("response", "page"), F.concat(F.lit("sha1:"), F.col("digest"))
    request = _record(F.lit(f"GET / HTTP/1.1{END * 2}"), Type="request", Record_ID=_record_id("request", "page"),
                      Concurrent_To=own, **common)
    response = _record(F.concat(answer, "html"), Type="response", Record_ID=own, Payload_Digest=digest, **common)
    revisit = _record(answer, Type="revisit", Record_ID=own, Payload_Digest=digest, Profile=SAME_PAYLOAD,
                      Refers_To=_record_id("response", "stored"), **common)
    metadata = _record(F.concat(F.lit("page-id: "), F.col("page").cast("string"), F.lit(END)), Type="metadata",
                       Record_ID=_record_id("metadata", "page"), Concurrent_To=own, **common)
    records = pages.select(F.concat_ws(END * 2, request, F.when(again, revisit).otherwise(response), metadata))
    records.write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.binary() if field.endswith("binary") else pa.string() for field in RECORD.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for head, block in read_records(content.as_buffer()):
                http, payload = None, None
                if head.get("warc-type") in ("response", "revisit", "request"):
                    first, _, rest = block.partition(b"\r\n\r\n")
                    http, payload = first.decode("utf-8", "replace"), rest if head["warc-type"] == "response" else None
                rows.append((head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-concurrent-to"),
                             head.get("warc-refers-to"), head.get("warc-payload-digest"), http, payload,
                             block.decode("utf-8", "replace") if http is None else None))
                size += len(block)
                if size > 4 << 20:
                    yield packed(rows)
                    rows, size = [], 0
            yield packed(rows)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of one archive, plain or gzip."""
    view, held = memoryview(data), bytearray()
    plain = bytes(view[:2]) != b"\x1f\x8b"
    unzip, place = zlib.decompressobj(31), 0

    def more() -> bool:
        nonlocal unzip, place
        if place >= len(view) and not unzip.unconsumed_tail:
            return False
        piece = bytes(view[place:place + (1 << 16)])
        place += len(piece)
        if plain:
            held.extend(piece)
            return True
        while piece:
            held.extend(unzip.decompress(piece))
            piece = unzip.unused_data
            if piece:
                unzip = zlib.decompressobj(31)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and more():
            pass
        if end < 0:
            if held.strip():
                raise ValueError("the archive ends inside a record's headers")
            return
        lines = bytes(held[:end]).decode("utf-8", "replace").strip().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record begins with {lines[0][:40]!r}")
        head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(head["content-length"])
        while len(held) < stop + 4 and more():
            pass
        if len(held) < stop:
            raise ValueError("the archive ends inside a record")
        yield head, bytes(held[end + 4:stop])
        del held[:stop + 4]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under a path. Damaged archives stop the job with an error."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(_parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``response``, ``request`` and ``metadata``.

    A request or metadata record belongs to the response or revisit that its concurrent-to
    identifier names, in whatever archive that lies; those that name none are left out. Of
    several such records of one capture, the one with the smallest identifier counts.
    """
    def beside(kind: str) -> DataFrame:
        row = F.min(F.struct("record_id", "target_uri", "http_head", "block")).alias(kind)
        return (records.where(F.col("type") == kind).where("concurrent_to is not null")
                .groupBy(F.col("concurrent_to").alias("record_id")).agg(row))

    main = records.where("type in ('response', 'revisit')").select("record_id", F.struct(
        "record_id", "type", "target_uri", "refers_to", "payload_digest", "http_head", "payload").alias("response"))
    return main.join(beside("request").join(beside("metadata"), "record_id", "full"), "record_id", "left").drop("record_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture's payload."""
    folder = f"{shared_dir(spark).rstrip('/')}/warc/{uuid.uuid4().hex}"
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    captures = assemble_captures(read_warc(spark, folder))
    page = F.regexp_extract("metadata.block", r"page-id: (-?\d+)", 1).cast("long")
    size = F.regexp_extract("response.http_head", r"Content-Length: (\d+)", 1).cast("long")
    found = materialize(captures.select(
        page.alias("page_id"), F.coalesce(F.octet_length("response.payload").cast("long"), size).alias("payload_bytes"),
        F.coalesce(F.sha1("response.payload"), F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.col("response.record_id").alias("id"), F.col("response.refers_to").alias("refers")))
    stored = found.where("record_type = 'response'").select(F.col("id").alias("refers"), F.col("page_id").alias("refers_to"))
    return found.join(stored, "refers", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
