"""Cut byte passages that an earlier document already holds, by sorting suffixes.

Sorting every suffix of a corpus would move fifty times its size, so suffixes
are sorted only where a repeat can begin or end:

1. Each 50-byte string is represented by the smallest hash among its 24-byte
   parts.  Neighbouring strings mostly share that part, and together they form a
   unit.  Equal strings have equal smallest parts, so a string can only repeat
   in units that share one.
2. Units are compared whole.  A unit that an earlier document holds as well is
   removed.  A unit whose part occurs in several documents, but in different
   surroundings, is open: some of its strings may repeat.
3. The suffixes of open units are range-partitioned by sampled splitters on
   their leading bytes, sorted within each range, and equal neighbours found.
   A suffix travels as its first two bytes and a fingerprint of its 50, so equal
   suffixes sort together and fall in one range: no match is cut by a border.
   It travels a second time with an independent fingerprint, and only what
   repeats by both is removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from syncweave.llm import holders
from syncweave.llm.intervals import intervals
from syncweave.llm.words import BASE, BYTE_VALUE, mix, pieces, utf8

MATCH_BYTES = 50
PART_BYTES = 24
SCAN_BYTES = 1 << 18
TASK_UNITS = 2_000_000
SAMPLED_TEXTS, SAMPLED_CHARS = 200, 20_000
HIGH = np.uint64(0xFFFFFFFF00000000)
LEAD = np.uint64(0xFFFF000000000000)
RESULT = "doc_id bigint, kept binary, n_bytes bigint, removed array<struct<start:bigint,length:bigint>>"
ARROW_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
FACTOR = {size: np.uint64(pow(int(BASE), size, 2**64)) for size in (1, 2, 4, 8, 16, 18)}


#: A second hash of a string, unrelated to the polynomial one: a factor for each place, and a value for each byte.
PLACE_FACTOR = mix(np.arange(1, MATCH_BYTES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
OTHER_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


@dataclass
class Units:
    """The units of one stretch of text: first string, number of strings, identity and text of each."""

    first: np.ndarray
    count: np.ndarray
    keys: np.ndarray
    text: np.ndarray
    suffixes: np.ndarray
    data: np.ndarray

    def confirming(self, at: np.ndarray) -> np.ndarray:
        """The suffixes at these positions with their second fingerprint."""
        total = np.zeros(len(at), dtype=np.uint64)
        for place, factor in enumerate(PLACE_FACTOR):
            total += OTHER_VALUE[self.data[at + place]] * factor
        return self.suffixes[at] & LEAD | mix(total) >> np.uint64(16)

    def spread(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all strings of the chosen units, and the text of each."""
        count = self.count[chosen]
        ends = np.cumsum(count)
        steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
        return np.repeat(self.first[chosen], count) + steps, np.repeat(self.text[chosen], count)


def scan(texts: list[bytes]) -> Iterator[tuple[int, Units]]:
    """Stretches of the texts, joined by one byte, with their first positions and units."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    text[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = -1  # the bytes between texts
    text = text[:len(data)]
    for base in range(0, len(data) - MATCH_BYTES + 1, SCAN_BYTES):
        stretch = slice(base, base + SCAN_BYTES + MATCH_BYTES - 1)
        yield base, find_units(data[stretch], text[stretch])


def find_units(data: np.ndarray, text: np.ndarray) -> Units:
    sums = {1: BYTE_VALUE[data]}
    for size in (1, 2, 4, 8, 16):
        sums[2 * size] = sums[size][:-size] * FACTOR[size] + sums[size][size:]
    strings = len(data) - MATCH_BYTES + 1
    whole = mix(sums[32][:strings] * FACTOR[18] + sums[16][32:32 + strings] * FACTOR[2] + sums[2][48:])
    least = mix(sums[16][:-8] * FACTOR[8] + sums[8][16:])
    for step in (1, 2, 4, 8, 11):  # the smallest of 2, 4, 8, 16 and at last 27 parts
        least = np.minimum(least[:-step], least[step:])
    inside = (text[:strings] == text[MATCH_BYTES - 1:]) & (text[:strings] >= 0)
    border = np.ones(strings + 1, dtype=bool)
    border[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1:strings] != text[:strings - 1])
    edges = np.flatnonzero(border)
    if np.diff(edges).max() > MATCH_BYTES:  # periodic text; first and last string must cover a unit
        edges = np.unique(np.concatenate([edges, *(np.arange(a, b, MATCH_BYTES) for a, b in zip(edges[:-1], edges[1:])
                                                   if b - a > MATCH_BYTES)]))
    first, last = edges[:-1], edges[1:] - 1
    valid = inside[first]
    first, last = first[valid], last[valid]
    ends = mix(whole[first] * BASE + whole[last] + (last - first).astype(np.uint64))
    lead = data[:strings].astype(np.uint64) << np.uint64(56) | data[1:strings + 1].astype(np.uint64) << np.uint64(48)
    part = mix(least[first])  # the smallest of many hashes has few set high bits
    return Units(first, last - first + 1, part & HIGH | ends >> np.uint64(32), text[first], lead | whole >> np.uint64(16), data)


def open_units(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell first holders which of their units share a part with a unit of another document."""
    if not len(keys):
        return keys, docs
    part = keys & HIGH
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    shared = np.repeat(several, np.diff(np.append(first, len(keys))))
    return mix(keys[shared]), docs[shared]


def sampled_splitters(texts: DataFrame, groups: int) -> np.ndarray:
    """Borders that give ranges of suffixes similar sizes; they only balance the work."""
    rows = texts.where(F.length("text") >= MATCH_BYTES).select(F.substring("text", 1, SAMPLED_CHARS)).limit(SAMPLED_TEXTS).collect()
    found = np.sort(np.concatenate([np.zeros(1, np.uint64), *(u.suffixes for _, u in scan([r[0].encode() for r in rows]))]))
    return found[np.arange(1, groups) * len(found) // groups]


def whole_characters(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The removed bytes, and with them the rest of every character that was cut."""
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    if not len(starts) or starts[0]:
        starts = np.concatenate([[0], starts])
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(text)))) if len(text) else gone


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
                          cut_characters: bool = True) -> DataFrame:
    """Return each document's remaining bytes and the byte intervals that were removed.

    A byte is removed if it lies in a 50-byte string that also starts in a
    document with a smaller id; strings are judged on the input texts.  ``kept``
    may split a character at a cut.  A null text is empty; shorter texts lose
    nothing; rows that repeat an id don't count as earlier than each other; a row
    without an id counts as the last document.  Without ``cut_characters``, ``kept``
    also loses the rest of split characters, and only that.  The columns in
    ``carry`` come back as the fields of ``carried``, without a join; others are
    ignored.
    """
    groups = holders.group_count(docs, text_col)
    whole = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"),
                        *([F.struct(*(docs[c] for c in carry)).alias("carried")] if carry else []))
    chosen = whole.select("doc_id", "text")
    schema = StructType([*docs.sparkSession.createDataFrame([], RESULT).schema, *whole.schema.fields[2:]])
    unit_ranges = holders.even_splitters(groups) & HIGH
    suffix_ranges = sampled_splitters(chosen, groups)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            own = holders.doc_ids(piece["doc_id"])
            for _, found in scan(utf8(piece["text"])):
                keys.append(found.keys)
                ids.append(own[found.text])
                held += len(found.keys)
            if held >= TASK_UNITS:
                yield from holders.settle(np.concatenate(keys), np.concatenate(ids), unit_ranges)
                keys, ids, held = [], [], 0
        if held:
            yield from holders.settle(np.concatenate(keys), np.concatenate(ids), unit_ranges)

    def suffixes(texts: pa.Table, told: pa.Table) -> pa.Table:
        known, keys, ids = holders.told_pairs(told), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for piece in holders.stored_texts(texts):
            own = holders.doc_ids(piece["doc_id"])
            for _, found in scan(utf8(piece["text"])):
                is_open = holders.among(holders.pairs(mix(found.keys), own[found.text]), known)
                at, text = found.spread(is_open)
                keys += [found.suffixes[at], found.confirming(at)]
                ids += [own[text]] * 2
        blocks = holders.settle(np.concatenate(keys), np.concatenate(ids), suffix_ranges)
        return pa.concat_tables([holders.merged(told), pa.Table.from_batches(blocks, holders.ARROW_BLOCKS)])

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        known = holders.told_pairs(told)
        done = [cut_piece(p, known) for p in holders.stored_texts(texts)]
        return pa.concat_tables(done) if done else to_arrow_schema(schema).empty_table()

    def cut_piece(texts: pa.Table, known: np.ndarray) -> pa.Table:
        own, raw = holders.doc_ids(texts["doc_id"]), utf8(texts["text"])
        steps = np.zeros(sum(len(t) + 1 for t in raw) + MATCH_BYTES, dtype=np.int32)
        for base, found in scan(raw):
            ids = own[found.text]
            whole = holders.among(holders.pairs(found.keys, ids), known)
            np.add.at(steps, base + found.first[whole], 1)
            np.add.at(steps, base + (found.first + found.count)[whole] + MATCH_BYTES - 1, -1)
            at, text = found.spread(holders.among(holders.pairs(mix(found.keys), ids), known))
            repeated = holders.among(holders.pairs(found.suffixes[at], own[text]), known)
            at, text = at[repeated], text[repeated]
            at = base + at[holders.among(holders.pairs(found.confirming(at), own[text]), known)]
            np.add.at(steps, at, 1)
            np.add.at(steps, at + MATCH_BYTES, -1)
        gone, start, rows = np.cumsum(steps) > 0, 0, []
        for doc, text in zip(texts["doc_id"].to_pylist(), raw):
            mask, data = gone[start:start + len(text)], np.frombuffer(text, np.uint8)
            left = ~(mask if cut_characters else whole_characters(mask, data))
            rows.append((doc, data[left].tobytes(), len(text), intervals(mask)))
            start += len(text) + 1
        result = as_result(rows)
        return result.append_column("carried", texts["carried"]) if carry else result

    parted = holders.grouped_texts(whole, groups)
    told = holders.answers(chosen.mapInArrow(units, holders.BLOCK_SCHEMA), groups, open_units)
    told = holders.answers(parted.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(suffixes, holders.BLOCK_SCHEMA), groups)
    return parted.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(cut, schema)


def as_result(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(ARROW_RESULT)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_RESULT)], schema=ARROW_RESULT)
