"""Which earlier document already holds a key, for very many keys per document.

A row per key would make the exchange many times larger than the text.  Here a
task reduces the keys of its own documents first and writes the rest as sorted
blocks, one block per key range.  A key range meets in one task, where every
document but the smallest that holds a key is told so.  Answers travel back as
blocks per group of documents.  A key held by a large part of the corpus costs
one entry per block, and the number of ranges and groups follows the size of
the corpus, so that each stays a bounded piece of work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.words import mix, pieces

GROUP_BYTES = 8 << 20
BLOCK_SCHEMA = "bucket int, part int, keys binary, docs binary"
ARROW_BLOCKS = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())])
LAST = np.iinfo(np.int64).max


def group_count(docs: DataFrame, text_col: str) -> int:
    """How many groups keep each near ``GROUP_BYTES`` of text, and all cores busy.

    Up to one block goes from every key range to every group, so there are no
    more of them than the text needs.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(total // GROUP_BYTES + 1, 2 * docs.sparkSession.sparkContext.defaultParallelism)


def doc_ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Document ids; a document without one counts as the last."""
    filled = column.cast(pa.int64()).fill_null(int(LAST))
    return filled.to_numpy(zero_copy_only=False) if isinstance(filled, pa.Array) else filled.to_numpy()


def squeeze(values: np.ndarray) -> bytes:
    """64-bit values as compressed byte planes; sorted keys are stored as the steps between them."""
    steps = np.diff(values, prepend=values.dtype.type(0)) if values.dtype == np.uint64 else values
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), 1)


def unsqueeze(block: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind) if kind == np.uint64 else steps


def grouped_texts(docs: DataFrame, groups: int) -> DataFrame:
    """The documents (doc_id, text and any others) as compressed blocks per group, which move at about half the size."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            part = doc_ids(batch["doc_id"]) % groups
            order = np.argsort(part, kind="stable")
            rows, part = batch.take(pa.array(order)), part[order]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, rows.schema, options=options) as out:
                    out.write_batch(rows.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([part[a]], pa.int32()), pa.array([block.getvalue().to_pybytes()], pa.binary())],
                                                 ["part", "texts"])

    return docs.mapInArrow(each, "part int, texts binary")


def stored_texts(table: pa.Table) -> Iterator[pa.Table]:
    """The documents of one group, a few MB at a time."""
    for block in table["texts"]:
        yield from pieces(pa.ipc.open_stream(block.as_buffer()).read_all(), "text")


def gather(blocks: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unsqueeze(b, kind) for b in blocks.to_pylist())])


def first_holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest document of each, then the entries of all later documents."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    if not len(keys):
        return keys, docs, keys, docs
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least = np.minimum.reduceat(docs, first)
    later = docs > np.repeat(least, np.diff(np.append(first, len(keys))))
    return keys[first], least, keys[later], docs[later]


def cut(owner: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """One block per owner; ``owner`` must be sorted."""
    if len(owner):
        edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(owner[a]), squeeze(keys[a:b]), squeeze(docs[a:b])


def even_splitters(groups: int) -> np.ndarray:
    """Borders of equal key ranges, for keys that are hashes."""
    return (np.arange(1, groups, dtype=np.float64) * (2.0 ** 64 / groups)).astype(np.uint64)


def key_blocks(keys: np.ndarray, docs: np.ndarray, splitters: np.ndarray) -> list[tuple]:
    """Blocks of sorted keys by key range."""
    ranges = np.searchsorted(splitters, keys, side="right")
    return [(bucket, -1, k, d) for bucket, k, d in cut(ranges, keys, docs)]


def answer_blocks(keys: np.ndarray, docs: np.ndarray, parts: int) -> list[tuple]:
    """Blocks that tell the documents of each group which of their keys an earlier document holds."""
    part = docs % parts
    order = np.argsort(part, kind="stable")
    return [(p, p, k, d) for p, k, d in cut(part[order], keys[order], docs[order])]


def as_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(ARROW_BLOCKS)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_BLOCKS)], schema=ARROW_BLOCKS)


def settle(keys: np.ndarray, docs: np.ndarray, splitters: np.ndarray) -> list[pa.RecordBatch]:
    """What a task can tell about its own documents, and the keys that other tasks must see."""
    own, least, later_keys, later_docs = first_holders(keys, docs)
    rows = key_blocks(own, least, splitters) + answer_blocks(later_keys, later_docs, len(splitters) + 1)
    return as_table(rows).to_batches()


def answers(blocks: DataFrame, groups: int, more: Callable | None = None) -> DataFrame:
    """Bring the blocks of each key range together and answer every later holder.

    ``more`` may add answers: it takes the sorted distinct keys of a range with
    their smallest documents, and returns further (keys, documents).
    """

    def meet(table: pa.Table) -> pa.Table:
        told = np.asarray(table["part"]) >= 0
        asked = table.filter(pa.array(~told))
        own, least, keys, docs = first_holders(gather(asked["keys"], np.uint64), gather(asked["docs"], np.int64))
        found = answer_blocks(keys, docs, groups) + (answer_blocks(*more(own, least), groups) if more else [])
        return pa.concat_tables([table.filter(pa.array(told)), as_table(found)])

    return blocks.groupBy("bucket").applyInArrow(meet, BLOCK_SCHEMA)


def pairs(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One value for a key in a document."""
    return mix(keys + mix(docs.view(np.uint64)))


def merged(told: pa.Table) -> pa.Table:
    """The answers of one group of documents as one block."""
    part = told["part"].to_pylist()[:1]
    return as_table([(p, p, squeeze(gather(told["keys"], np.uint64)), squeeze(gather(told["docs"], np.int64))) for p in part])


def told_pairs(table: pa.Table) -> np.ndarray:
    """The answers of one group of documents."""
    return np.unique(pairs(gather(table["keys"], np.uint64), gather(table["docs"], np.int64)))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
