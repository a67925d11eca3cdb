"""Write web pages to WARC archives, and find and read them by a two-level capture index.

The index holds a line for each record, sorted by URL with the host reversed, in compressed
blocks.  A sparse directory lists the first line of each block.  A lookup searches the
directory, then one block, and reads only the record's range of its archive.

Archives are written by Spark.  Records are read through ``pyarrow.fs``, so the folder must be in a store that
both know: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checkpoint, prepare, small

# About how much one archive holds.
ARCHIVE_BYTES = 64 << 20

# Lines of an index block, and the most blocks: the directory has one line for each.
BLOCK_LINES = 2000
MOST_BLOCKS = 100_000

PAGE = "urn:page:"
BREAK = "\r\n"
RECORD_END = BREAK * 2
LAST = "\U0010ffff"

_HEX_AS_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, which writes each 40 bits as 8 characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.upper(F.concat(*parts)), _HEX_AS_32, _BASE_32)


def _header(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields])


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    stored as a response.  The others become revisit records, which name it and repeat its
    HTTP header.  A null payload counts as empty, a null url as an empty one; white space and control characters in
    urls are dropped.
    """
    prepare(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), payload_digest(payload).alias("digest"),
    )
    digests = checkpoint(rows.groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("n")))
    total = digests.agg(F.sum(F.col("size") + 500).alias("bytes"), F.sum("n").alias("n")).first()
    copied = digests.where((F.col("n") > 1) & (F.col("size") >= least_bytes)).select("digest", "original")
    rows = rows.join(small(copied), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), _header(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string")),
    ), F.lit(BREAK))
    block = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("payload")))
    page = F.concat(F.lit(f"<{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _header(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", page),
            ("WARC-Date", F.lit(captured)), ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ),
        F.when(revisit, _header(
            ("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("original").cast("string"), F.lit(">"))),
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        _header(("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block).cast("string"))),
        F.lit(BREAK),
    )
    records = rows.select(F.concat(head.cast("binary"), block).cast("string").alias("record"))
    mean = (total.bytes or 0) / max(total.n or 0, 1)
    most = max(1, int(ARCHIVE_BYTES / max(mean, 1)))
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", most).text(path)


def url_key(url: str | None) -> str:
    """A URL's sort key: the host's names in reverse, then the rest without scheme and fragment."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open(folder: str, name: str):
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def records_of(file) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header of each record of an open archive, read one after another."""
    at, size = 0, file.size()
    while at < size:
        part, step = b"", 4096
        while (end := part.find(RECORD_END.encode())) < 0:
            part = file.read_at(min(step, size - at), at)
            if len(part) == size - at and RECORD_END.encode() not in part:
                raise ValueError(f"the archive breaks off in the record at {at}")
            step *= 4
        fields = _fields(part[:end])
        length = end + 2 * len(RECORD_END) + int(fields["Content-Length"])
        yield at, length, fields
        at += length


def _folder(path: str) -> str:
    """A path as ``pyarrow.fs`` takes it."""
    return "file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path


def build_index(spark: SparkSession, archives: str, index: str) -> None:
    """Scan the archives of a folder and write their capture index to a new one."""
    prepare(spark)
    folder = _folder(archives)

    @F.pandas_udf("array<struct<key: string, line: string>>")
    def scanned(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: list(_entries(folder, path.rsplit("/", 1)[1])))

    files = spark.read.format("binaryFile").load(archives).select("path")
    files = files.repartition(max(1, files.count()))
    lines = checkpoint(files.select(F.explode(scanned("path")).alias("e")).select("e.key", "e.line"))
    size = max(BLOCK_LINES, -(-lines.count() // MOST_BLOCKS))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        for batch in batches:
            held += batch["line"].tolist()
            while len(held) >= size:
                yield _block(held[:size])
                held = held[size:]
        if held:
            yield _block(held)

    # Lines are unique, so a URL with many captures is cut into several ranges.
    lines.repartitionByRange("line").sortWithinPartitions("line").select("line").mapInPandas(
        packed, "first string, data binary"
    ).write.parquet(index)


def _entries(folder: str, name: str) -> Iterator[dict]:
    with _open(folder, name) as file:
        for offset, length, fields in records_of(file):
            key = url_key(fields.get("WARC-Target-URI"))
            page = fields["WARC-Record-ID"].strip("<>").removeprefix(PAGE)
            yield {"key": key, "line": f"{key}\t{page}\t{name}\t{offset}\t{length}"}


def _block(lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"first": [lines[0]], "data": [zlib.compress("\n".join(lines).encode())]})


def find_captures(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """Where the captures of ``urls`` (a column ``url``) lie: ``file``, ``offset``, ``length``.

    Each capture is returned once, however often its URL is asked for.  URLs without captures return nothing.
    """
    prepare(spark)
    blocks = spark.read.parquet(index)
    directory = spark.sparkContext.broadcast(sorted(r.first for r in blocks.select("first").collect()))

    @F.pandas_udf("string")
    def keyed(urls: pd.Series) -> pd.Series:
        return urls.map(url_key, na_action=None)

    @F.pandas_udf("array<string>")
    def held_by(keys: pd.Series) -> pd.Series:
        first = directory.value
        return keys.map(lambda k: first[max(0, bisect_right(first, f"{k}\t") - 1) : bisect_right(first, f"{k}\t{LAST}")])

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for data in block["data"]:
            lines = zlib.decompress(data).decode().split("\n")
            for key in wanted["key"]:
                found += lines[bisect_left(lines, f"{key}\t") : bisect_right(lines, f"{key}\t{LAST}")]
        rows = [line.rsplit("\t", 3)[1:] for line in found]
        return pd.DataFrame(rows, columns=["file", "offset", "length"]).astype({"offset": int, "length": int})

    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    keys = urls.select(url.alias("url")).distinct().select(keyed("url").alias("key")).distinct()
    keys = keys.select("key", F.explode(held_by("key")).alias("first"))
    return keys.groupBy("first").cogroup(blocks.groupBy("first")).applyInPandas(
        lambda wanted, block: search(block, wanted), "file string, offset long, length long"
    )


def read_captures(archives: str, captures: DataFrame) -> DataFrame:
    """Read records by their ranges: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``.

    Size and digest are those of the full payload.  A revisit has no payload of its own: it is that of
    the page that it refers to.
    """
    folder = _folder(archives)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            rows = []
            for capture in batch.itertuples():
                if capture.file != name:
                    if file:
                        file.close()
                    name, file = capture.file, _open(folder, capture.file)
                rows.append(_parsed(file.read_at(capture.length, capture.offset)))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"}
            )

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInPandas(read, schema)


def _page(field: str | None) -> int | None:
    number = (field or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(RECORD_END.encode())
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(RECORD_END.encode())
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    size = int(_fields(http)["Content-Length"])
    return (
        _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
        size, digest, None if revisit else payload,
    )
