"""Turn documents into fill-in-the-middle examples, and examples back into documents.

A text is cut twice between tokens, and its parts are written in another order
with a marker before each.  All texts of a batch are moved at once: each part
has one shift between its old and its new place, differences of shifts are set
where parts begin, and their running sum gives the new place of every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from syncweave.llm.words import pieces, utf8

SEED = 1
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
FIM_PERCENT = 90
SPM_PERCENT = 20
PLAIN, PSM, SPM = "plain", "psm", "spm"
BLOCK_BYTES = 1 << 20
IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])


def places(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For every byte of ``size``, a block at a time, its place plus the shift of the part it lies in."""
    jumps = np.diff(shifts, prepend=0)
    for a in range(0, size, BLOCK_BYTES):
        b = min(a + BLOCK_BYTES, size)
        first, last = np.searchsorted(starts, [a, b])
        moved = np.zeros(b - a, np.int64)
        np.add.at(moved, starts[first:last] - a, jumps[first:last])
        moved[0] += a + (shifts[first - 1] if first else 0)
        moved[1:] += 1
        yield slice(a, b), np.cumsum(moved)


def token_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where tokens start: at every character but letters that follow a letter of the same text."""
    letter = IS_LETTER[data]
    new = (data & 0xC0) != 0x80
    new[1:] &= ~(letter[1:] & letter[:-1])
    new[begins[begins < len(data)]] = True
    return np.flatnonzero(new)


def rearrange(texts: list[bytes], draws: np.ndarray) -> tuple[list[bytes], list[str], np.ndarray]:
    """The written examples, their forms, and per text its tokens and the characters of prefix and middle."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    tokens = token_starts(data, begins)
    first = np.searchsorted(tokens, begins)
    n = np.searchsorted(tokens, ends) - first
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    at = np.append(tokens, len(data))
    a, b = (np.where(cut < n, at[np.minimum(first + cut, len(tokens))], ends) for cut in cuts.T)
    plain = np.array([not t or any(m in t for m in MARKERS) for t in texts], bool) | (draws[:, 2] % 100 >= FIM_PERCENT)
    a, b = np.where(plain, ends, a), np.where(plain, ends, b)
    suffix_first = draws[:, 3] % 100 < SPM_PERCENT

    mark = np.where(plain, 0, len(PREFIX))
    out_ends = np.cumsum(ends - begins + 3 * mark)
    out = out_ends - (ends - begins + 3 * mark)
    to_prefix = out + mark + np.where(suffix_first & ~plain, mark + ends - b, 0)
    to_suffix = out + mark + np.where(suffix_first, 0, mark + a - begins)
    to_middle = out + 3 * mark + (a - begins) + (ends - b)
    written = np.empty(int(out_ends[-1]), np.uint8)
    for marker, to in zip(MARKERS, (to_prefix, to_suffix, to_middle)):
        written[(to[~plain] - len(marker))[:, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    starts = np.stack([begins, a, b], axis=1).ravel()
    shifts = np.stack([to_prefix - begins, to_middle - a, to_suffix - b], axis=1).ravel()
    for block, to in places(starts, shifts, len(data)):
        written[to] = data[block]

    forms = np.where(plain, PLAIN, np.where(suffix_first, SPM, PSM)).tolist()
    return [written[i:j].tobytes() for i, j in zip(out, out_ends)], forms, np.stack(
        [n, characters(data, begins, a), characters(data, a, b)], axis=1)


def characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero((data[i:j] & 0xC0) != 0x80) for i, j in zip(starts, ends)], np.int64)


def restore(examples: list[bytes], forms: list[str | None]) -> list[bytes]:
    """The original texts, from the written examples and their forms alone."""
    data = np.frombuffer(b"".join(examples), np.uint8)
    at, size, starts, shifts, ends = 0, 0, [], [], []
    for text, form in zip(examples, forms):
        parts = [(0, len(text))]
        if form in (PSM, SPM):
            p, s, m = (text.index(marker) for marker in MARKERS)
            parts = [(p + 3, s if form == PSM else m), (m + 3, len(text)), (s + 3, m if form == PSM else p)]
        for start, end in parts:
            starts.append(size)
            shifts.append(at + start - size)
            size += end - start
        ends.append(size)
        at += len(text)
    back = np.empty(size, np.uint8)
    for block, source in places(np.array(starts, np.int64), np.array(shifts, np.int64), size):
        back[block] = data[source]
    return [back[i:j].tobytes() for i, j in zip([0, *ends], ends)]


def draw(doc_id: Column, seed: int, number: int) -> Column:
    """One of several unsigned 32-bit numbers that follow from seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Return (doc_id, n_tokens, form, prefix_chars, middle_chars, text), one example per document.

    Cuts, and whether a text is cut at all, follow from ``seed`` and the id, so
    repeated rows give equal examples; a null id draws like an empty one.  Empty
    and null texts, and texts that hold a marker, stay as they are: their form is
    ``plain`` and they have no prefix and middle.  Other columns are ignored.  A
    very long text is handled whole and needs several times its size in memory.
    """
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").cast("binary").alias("text"),
                         *(draw(docs[id_col], seed, i).alias(f"draw{i}") for i in range(4)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            draws = np.stack([np.asarray(piece[f"draw{i}"]) for i in range(4)], axis=1)
            texts, forms, sizes = rearrange(utf8(piece["text"]), draws)
            n, prefix, middle = sizes.T.copy()
            plain = np.array(forms) == PLAIN
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(n), pa.array(forms, pa.string()), pa.array(prefix, mask=plain),
                 pa.array(middle, mask=plain), pa.array(texts, pa.binary())],
                ["doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "text"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(each, f"doc_id {kind}, n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                   "text binary").withColumn("text", F.col("text").cast("string"))


def restore_documents(examples: DataFrame) -> DataFrame:
    """The examples with one more column, ``restored``: the text that each was made from."""
    schema = StructType([*examples.schema, StructField("restored", BinaryType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            back = restore(utf8(piece["text"]), piece["form"].to_pylist())
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(back, pa.binary())], [*piece.schema.names, "restored"])

    return examples.mapInArrow(each, schema).withColumn("restored", F.col("restored").cast("string"))
