"""Write pages to WARC archives and read archives back, damaged ones too.

Archives are written by Spark's text writer, so only files of finished tasks appear, in any store that Spark can write to.
Each record is a gzip member of its own. A member shorter than 16 MiB ends in a zero byte (the top of its length), which
serves as the line separator: the file is then exactly the members one after the other. A longer record is followed by an
empty member for the same reason.

Of records with equal payloads, one is written in full and the others as revisits that refer to it.

The reader checks each record. After a failed check it searches for the next gzip member or version line that begins a sound
record, goes on from there, and reports the bytes in between as a gap. A member may hold many records: the sound ones are kept
when others in it are damaged, or when the member itself is.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.tables import stored
from repotide.session import new_work_dir

_log = logging.getLogger(__name__)

#: Payloads from this size on are written once.
REVISIT_BYTES = 1000
#: An archive takes no further record beyond this size. Archives are read whole, so this bounds what a task holds.
ARCHIVE_BYTES = 128 << 20
#: Pages name no time of capture.
UNDATED = "1970-01-01T00:00:00Z"
_SIXTEEN_MIB = 1 << 24
_RECORD_ID = "urn:page:"

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")

READ_SCHEMA = ("file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
               "target_uri string, payload_bytes long, payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str, response: int | None) -> bytes:
    """One record as a gzip member; `response` is the page that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>",
        "WARC-Date": UNDATED, "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if response is not None:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{response}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()
    if len(head.encode()) + len(block) + 4 >= _SIXTEEN_MIB:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += packer.flush()
    return member


def _records(batches: Iterator[pa.RecordBatch], archive_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each page's record, and the number of the archive that it goes to among those of its task."""
    archive = held = 0
    for batch in batches:
        archives, records = [], []
        for row in zip(*(batch.column(i) for i in range(6)), strict=True):
            record = _record(*(value.as_py() for value in row))
            if held and held + len(record) > archive_bytes:
                archive, held = archive + 1, 0
            held += len(record)
            archives.append(archive)
            records.append(record[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(archives, pa.int32()), pa.array(records, pa.binary())], ["archive", "value"])


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per page to WARC files of at most `archive_bytes` in `folder`, which must not exist yet.

    Only a record that is larger by itself makes a larger file.

    Takes `page_id`, `url` and `html` (null: an empty payload); other columns are ignored. Of the pages with equal payloads of
    `REVISIT_BYTES` or more, the one with the largest page_id holds the payload. A page without an id is never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("size", F.length("payload").cast("long"))
    sized = sized.withColumn("sha1", F.sha1("payload"))
    repeated = stored(sized.where(f"size >= {REVISIT_BYTES}").groupBy("sha1")
                      .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
                      .select("sha1", "response"), "repeated-payloads")
    refers = F.when((F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    records = (sized.join(repeated, "sha1", "left").withColumn("response", refers)
               .select("page_id", "url", F.when(F.col("response").isNull(), F.col("payload")).alias("payload"), "size", "sha1",
                       "response"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _records(batches, archive_bytes)

    (records.mapInArrow(packed, "archive int, value binary").select("archive", F.col("value").cast("string"))
     .write.option("lineSep", "\0").partitionBy("archive").text(folder))


def _unpacked(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at `start` up to its end or to a damage, where that is, and what is wrong there."""
    reader = zlib.decompressobj(31)
    content, at, step = [], start, 1 << 20
    while not reader.eof:
        if at >= len(data):
            return b"".join(content), at, "cut short"
        part, before = data[at:at + step], reader.copy()
        try:
            content.append(reader.decompress(part))
            at += len(part)
        except zlib.error as error:
            reader, step = before, step // 2  # ever smaller steps lead up to the damage
            if not step:
                return b"".join(content), at, str(error)
    return b"".join(content), at - len(reader.unused_data), None


def _parsed(record: bytes, start: int = 0) -> tuple[dict, int]:
    """The fields of the record at `start`, and where it ends."""
    header = _HEADER.match(record, start)
    if not header:
        raise ValueError("no record header")
    named = dict(line.split(b":", 1) for line in header[1].split(b"\r\n")[:-1] if b":" in line)
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in named.items()}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    end = header.end() + int(length)
    if record[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = record[header.end():end]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if stated else len(payload)
    digest = fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:"):
        digest = base64.b32decode(digest[5:]).hex()
        if fields.get("warc-type") == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError("wrong payload digest")
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest or None, "payload": payload}, end + 4


def _records_within(content: bytes, damage: str | None) -> tuple[list[dict], str | None]:
    """The sound records of an unpacked member, and the first problem if there is one.

    Of a member that is cut short, the record at the very end does not count. After any other damage, earlier bytes may be
    wrong too, so only records that their own digest confirms count.
    """
    whole, cut = damage is None, damage == "cut short"
    found, at = [], 0
    while 0 <= at < len(content):
        try:
            fields, end = _parsed(content, at)
        except ValueError as error:
            damage = damage or str(error)
            at = content.find(_VERSION, at + 1)
            continue
        confirmed = fields["record_type"] == "response" and re.fullmatch("[0-9a-f]{40}", fields["payload_digest"] or "")
        if whole or (end < len(content) if cut else confirmed):
            found.append(fields)
        at = end
    return found, damage


def _next_start(data: bytes, start: int) -> int:
    """The next place at which a member or a plain record may begin."""
    found = [at for at in (data.find(_MEMBER, start), data.find(_VERSION, start)) if at >= 0]
    return min(found, default=len(data))


def salvaged(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, gzipped or plain, and a row with a `problem` for each gap between them.

    Records that are saved from a damaged member lie within the bytes of a gap.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        found, end, following, wrong = [], at, None, "no record"
        if data.startswith(_MEMBER, at):
            content, end, damage = _unpacked(view, at)
            found, wrong = _records_within(content, damage)
            following = end if damage is None and found else None
        elif data.startswith(_VERSION, at):
            try:
                fields, end = _parsed(data, at)
                found, wrong = [fields], None
            except ValueError as error:
                wrong = str(error)
        if wrong is None and gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from ({"start": at, "end": end, **fields} for fields in found)
        if wrong is None:
            at = end
            continue
        if gap is None:
            gap, problem = at, wrong
        at = following or _next_start(data, at + 1)
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(df: DataFrame) -> DataFrame:
    """Records and gaps of the archives in `df` (`path` and `content`, as Spark's binaryFile source reads them).

    A row has either a record's fields or a `problem`; `start` and `end` are its bytes in the file. An empty file has no rows.
    Spark reads no file above 2 GiB this way.
    """
    names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], types[field.split()[1]]) for field in READ_SCHEMA.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for row in salvaged(content.as_py()):
                    rows.append({name: row.get(name) for name in names} | {"file": path.as_py()})
                    held += len(row.get("payload") or b"")
                    if held > (8 << 20):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return df.select("path", "content").mapInArrow(read, READ_SCHEMA)


def archive_contents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the archives in `folder` hold, without payloads, and their gaps: (file, start, end, problem).

    Both are written to tables below the shared checkpoint folder. A gap is also logged, since pages may be lost there.
    """
    archives = spark.read.format("binaryFile").load(folder)
    rows = stored(read_archives(archives).drop("payload"), "archive-contents")
    gaps = stored(rows.where("problem is not null").select("file", "start", "end", "problem"), "archive-gaps")
    count = gaps.count()
    if count:
        _log.warning("%d gaps in the archives in %s, listed in %s", count, folder, gaps.inputFiles()[0].rpartition("/")[0])
    return rows.where("problem is null").drop("problem"), gaps


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives below the shared checkpoint folder and list what the archives hold.

    Returns per page: page_id, payload_bytes, payload_digest (SHA-1 in hex; both of the full payload, for revisits too),
    record_type (response or revisit) and refers_to (the page that a revisit refers to). Without pages there are no rows.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    records, _ = archive_contents(pages.sparkSession, folder)

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, {len(_RECORD_ID) + 1}) as bigint)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
