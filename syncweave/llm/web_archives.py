"""Write web pages as WARC archives compressed with Zstandard, and read such archives back.

An archive begins with a skippable frame that holds its compression dictionary.
After it comes one frame per record.  Spark's own text writer puts the frames
into files, so archives can lie on any file system that Spark writes to, and a
lost task is repeated like any other; where that writer wants a line end it gets
an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm.saved import saved
from syncweave.llm.words import pieces

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 1 << 20
LEVEL = 3
READ_BYTES = 1 << 16
OUT_BYTES = 8 << 20
#: At most this many payloads can each make up more than one in so many pages.
FREQUENT = 1000

ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"
LINE, GAP = b"\r\n", b"\r\n\r\n"

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)


def head(first: str, fields: list[tuple[str, str | None]]) -> bytes:
    """A first line and named fields, as WARC and HTTP headers have them; fields without a value are left out."""
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields if value is not None), "", ""]).encode()


def record(page_id: str | None, url: str | None, digest: str, size: int, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """One page as a response record, or as a revisit record without payload if it refers to an earlier page."""
    again = refers_to is not None
    http = head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(size))])
    block = http if again else http + payload
    return head("WARC/1.1", [
        ("WARC-Type", "revisit" if again else "response"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{quote(page_id or '')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else "".join(c if c > " " else quote(c) for c in url)),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<{ID_PREFIX}{quote(refers_to)}>" if again else None),
        ("WARC-Profile", REVISIT_PROFILE if again else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block)))]) + block + GAP


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the first records of an archive, or none where they are too few or too short."""
    sample, size = [], 0
    for item in records:
        if size + len(item) <= SAMPLE_BYTES:
            sample.append(item)
            size += len(item)
    if len(sample) < 8 or size < 8 * 1024:
        return None
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, k=512, d=8)
    except zstandard.ZstdError:  # records that have nothing in common
        return None


def frames(batches: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    """The frames of one archive from its records, the dictionary's frame first."""
    first = next(batches, None)
    if first is None:
        return
    options = {}
    if trained := train_dictionary(first):
        trained.precompute_compress(level=LEVEL)
        options["dict_data"] = trained
        yield [struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained.as_bytes()]
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **options)
    for records in chain([first], batches):
        yield [compressor.compress(item) for item in records]


def shared_payloads(facts: DataFrame) -> DataFrame:
    """(page_id, digest, first_id) of pages whose payload an earlier page has, by ``digest`` and smallest id.

    Payloads that make up more than a thousandth of all pages are few and are
    joined by broadcast, so that their pages don't meet in one task.
    """
    groups = facts.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    often = F.col("copies") * FREQUENT > facts.count()
    frequent = F.broadcast(groups.where(often).drop("copies"))
    rare = facts.join(frequent.select("digest"), "digest", "left_anti").join(groups.where(~often).drop("copies"), "digest")
    return (facts.join(frequent, "digest").unionByName(rare).where(~F.col("page_id").eqNullSafe(F.col("first_id")))
            .select("page_id", "digest", "first_id").distinct())


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = NO_DATE, min_shared_bytes: int = MIN_SHARED_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page into archives of about ``archive_bytes`` of payload under ``path``.

    Of pages with equal payloads of at least ``min_shared_bytes``, the one with
    the smallest id holds the payload and the others revisit it; repeats of its
    own row hold it too, and a null id counts as the greatest.  A null payload is
    empty, a null URL is left out, other columns are ignored.  Without pages the
    archives hold no record.
    """
    chosen = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"),
                          F.coalesce(pages[payload_col].cast("string"), F.lit("")).cast("binary").alias("payload"))
    chosen = chosen.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("bigint"))
    facts = saved(chosen.select("page_id", "digest", "size"), "payloads")
    again = shared_payloads(facts.where(F.col("size") >= min_shared_bytes).drop("size"))
    archives = (facts.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1
    key = F.concat("digest", F.coalesce(F.concat(F.lit(":"), F.col("page_id").cast("string")), F.lit("")))
    again = again.select(key.alias("key"), F.col("first_id").cast("string").alias("refers_to"))
    chosen = chosen.withColumn("key", key)
    if archives > int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")):  # else the join's own parts are small enough
        chosen, again = chosen.repartition(archives, "key"), again.repartition(archives, "key")
    rows = (chosen.join(again.hint("shuffle_hash"), "key", "left")
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "digest", "size", "refers_to",
                    F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ([record(r["page_id"], r["url"], r["digest"], r["size"], r["payload"], r["refers_to"], date)
                    for r in piece.to_pylist()] for batch in batches for piece in pieces(batch, "payload"))
        for written in frames(records):
            yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], ["value"])

    (rows.mapInArrow(each, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME.decode()).text(path))


def skippable(data: memoryview, at: int) -> tuple[int, int] | None:
    """Kind and size of the skippable frame at a place, if one is there."""
    magic, size = struct.unpack("<II", data[at:at + 8]) if len(data) - at >= 8 else (0, 0)
    return (magic, size) if magic in SKIPPABLE else None


def archive_decompressor(data: memoryview) -> zstandard.ZstdDecompressor:
    """A decompressor with the dictionary of the leading skippable frame, which may itself be compressed."""
    kind, size = skippable(data, 0) or (0, 0)
    if kind != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    content = bytes(data[8:8 + size])
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def read_frames(data: memoryview) -> Iterator[tuple[bytes, str | None]]:
    """Every record of an archive with null, or what could be read of it with the reason why the rest could not."""
    decompressor, at = archive_decompressor(data), 0
    while at < len(data):
        if skipped := skippable(data, at):
            at += 8 + skipped[1]
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                stop = min(at + READ_BYTES, len(data))
                parts.append(frame.decompress(data[at:stop]))
                at = stop - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield b"".join(parts), f"damaged frame: {error}"
            return
        yield b"".join(parts), None if frame.eof else "archive ends inside a record"


def fields_of(text: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = text.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def page_of(uri: str | None) -> str | None:
    """The page id that a record id names, or null."""
    return unquote(uri.strip("<>")[len(ID_PREFIX):]) or None if uri and uri.strip("<>").startswith(ID_PREFIX) else None


def parse(item: bytes, problem: str | None) -> dict:
    """One record's fields and payload, with the first thing found wrong in it."""
    top, _, rest = item.partition(GAP)
    version, fields = fields_of(top)
    length = int(fields["content-length"]) if fields.get("content-length", "").isdecimal() else -1
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in fields]
    if not problem and not version.startswith("WARC/1."):
        problem = "not a WARC record"
    if not problem and missing:
        problem = f"missing {missing[0]}"
    if not problem and (length < 0 or len(rest) != length + len(GAP) or not rest.endswith(GAP)):
        problem = f"block of {len(rest) - len(GAP)} bytes instead of {fields['content-length']}"
    block = rest[:max(length, 0)]
    http, _, payload = block.partition(GAP) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    told = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    size = fields_of(http)[1].get("content-length", "")
    if fields.get("warc-type") == "revisit":
        payload, digest, size = None, told, int(size) if size.isdecimal() else None
    else:
        digest = hashlib.sha256(payload).hexdigest()
        if not problem and (told not in ("", digest) and ":" not in told or size.isdecimal() and int(size) != len(payload)):
            problem = "payload differs from its digest or length"
        size = len(payload)
    return {"page_id": page_of(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "refers_to": page_of(fields.get("warc-refers-to")),
            "payload_bytes": size, "payload_digest": digest, "payload": payload, "problem": problem}


RECORD = ("page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, "
          "payload binary, problem string")
ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.binary() if kind == "binary" else pa.string())
                   for name, kind in (column.split() for column in RECORD.split(", "))])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Return one row per record of all archives under ``path``.

    ``page_id`` and ``refers_to`` are null for record ids that name no page.
    A revisit has the digest and length of the payload that it refers to, but no
    payload.  ``problem`` says what is wrong with a record, and is null if its
    version, required fields, lengths and payload digest hold; what follows a
    damaged frame can't be read.  Each archive is read by one task.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (item for batch in batches for item in batch["content"]):
            rows, size = [], 0
            for item, problem in read_frames(memoryview(content.as_buffer())):
                rows.append(parse(item, problem))
                if not with_payload:
                    rows[-1]["payload"] = None
                size += len(item)
                if size > OUT_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(each, RECORD)
