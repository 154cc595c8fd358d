"""Pack tokenised documents into fixed-length sequences with the sum-of-squares rule.

Each task packs its documents as they come.  A document fills whole sequences
first; its rest goes where it keeps the fill levels of open sequences most
varied: of all levels it fits, the one that leaves the smallest sum of squared
level counts.  Varied levels make it likely that the next rest fits exactly.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from syncweave.llm.words import pieces, utf8

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VOCABULARY = "word_bpe_49k.json"
BREAK, BREAK_ID = "<|endoftext|>", 49407
CACHED_WORDS = 600_000
OPEN_SEQUENCES = 512
SCHEMA = ("doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class WordTokens:
    """Token ids of texts, word by word.

    The vocabulary never joins characters across white space, so a word's ids
    don't depend on its neighbours, nor do those of a run of letters before a
    comma or full stop.  New words of letters go straight to the tokenizer's
    model; others are encoded together, with a special token between them.  The
    ids of recent words are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.marks = {mark: np.array(self.encode(mark.decode()), dtype="<u4").tobytes() for mark in (b",", b".")} | {b"": b""}

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words, which are in small letters unless they hold a special token."""
        others = set()
        for word in words:
            stem = word[:-1] if word[-1:] in self.marks else word
            if stem.isalpha() and stem.islower():
                ids = self.known.get(stem) or np.array(
                    [t.id for t in self.tokenizer.model.tokenize(stem.decode())], dtype="<u4").tobytes()
                self.known[word] = ids + self.marks[word[len(stem):]]
            else:
                others.add(word)
        if others:
            self.encode_together(others)

    def encode_together(self, words: set[bytes]) -> None:
        plain = [w for w in words if b"<|" not in w]
        ids = np.array(self.encode(BREAK.join(w.decode() for w in plain)), dtype="<u4")
        ends = np.append(np.flatnonzero(ids == BREAK_ID), len(ids))
        start = 0
        for word, end in zip(plain, ends):
            self.known[word] = ids[start:end].tobytes()
            start = end + 1
        for word in words.difference(plain):
            self.known[word] = np.array(self.encode(word.decode()), dtype="<u4").tobytes()

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers, with the end token."""
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]  # the vocabulary has no capitals
        words = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := words.difference(self.known):
            self.learn(new)
        end = np.array([END_TOKEN], dtype="<u4").tobytes()
        for ws in split:
            yield b"".join(map(self.known.__getitem__, ws)) + end


class Packer:
    """Open sequences of one task by fill level, and the pieces that each holds."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.done: list[tuple] = []

    def close(self, parts: list[tuple]) -> None:
        """Number a sequence and give its pieces their places in it."""
        offset = 0
        for doc, start, ids, total in parts:
            self.done.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        total, full = len(ids) // 4, len(ids) // 4 // self.size * self.size
        for start in range(0, full, self.size):
            self.close([(doc, start, ids[4 * start:4 * (start + self.size)], total)])
        if rest := total - full:
            level = self.best_level(rest)
            parts = self.open[level].pop() if level else []
            self.levels[level] -= bool(level)
            parts.append((doc, full, ids[4 * full:], total))
            if level + rest == self.size:
                self.close(parts)
            else:
                self.open[level + rest].append(parts)
                self.levels[level + rest] += 1
                if self.levels.sum() > OPEN_SEQUENCES:
                    self.finish()

    def best_level(self, rest: int) -> int:
        """The level, 0 for a new sequence, whose use leaves the smallest sum of squared counts."""
        count = self.levels[:self.size - rest + 1]
        after = self.levels[rest:self.size + 1]
        change = np.where(count > 0, 2 * (after - count) + 2, np.iinfo(np.int64).max)
        change[0] = 2 * after[0] + 1
        change[-1] = -2 * count[-1] + 1 if count[-1] else change[-1]  # a full sequence leaves the levels
        return int(np.argmin(change))

    def finish(self) -> None:
        """Cut what stands in open sequences to fill as many as possible.

        The last one is cut into sequences whose lengths are powers of two,
        which need no padding.
        """
        parts = [p for level in sorted(self.open, reverse=True) for seq in self.open[level] for p in seq]
        self.open.clear()
        self.levels[:] = 0
        left = sum(len(p[2]) // 4 for p in parts)
        room, held = 0, []
        for doc, start, ids, total in parts:
            while ids:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                take = min(room, len(ids) // 4)
                held.append((doc, start, ids[:4 * take], total))
                start, ids, room = start + take, ids[4 * take:], room - take
                if not room:
                    self.close(held)
                    held = []


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Return the pieces of all documents with their places in sequences and, if asked, their token ids.

    ``vocabulary`` is the path of the tokenizer file, by default the 49k word
    vocabulary in the folder that TOKENIZER_DIR names.  Each document ends with
    one end token; an empty or null text is that token alone.  A sequence is
    full or its length is a power of two.  Repeated rows are packed as often as
    they occur, a null id is kept, other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = SCHEMA.format(kind=chosen.schema["doc_id"].dataType.simpleString()) + (", ids binary" if with_ids else "")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        kind = None
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            kind = piece.schema.field("doc_id").type
            for doc, ids in zip(piece["doc_id"].to_pylist(), tokens.ids(utf8(piece["text"]))):
                packer.add(doc, ids)
            yield from rows(packer, kind, with_ids)
        packer.finish()
        yield from rows(packer, kind, with_ids)

    return chosen.mapInArrow(each, schema)


def rows(packer: Packer, kind: pa.DataType | None, with_ids: bool) -> Iterator[pa.RecordBatch]:
    if packer.done:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
        kinds = [kind, *[pa.int64()] * 6] + [pa.binary()] * with_ids
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packer.done), kinds)], names)
        packer.done = []


LOADED: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """One tokenizer per worker process, which runs many tasks."""
    if path not in LOADED:
        LOADED[path] = WordTokens(path)
    return LOADED[path]
