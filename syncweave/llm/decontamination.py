"""Find benchmark items in documents, whole or slightly changed.

A passage is compared with an item by their five-word shingles, weighted by how
rare their words are.  A similar passage holds most of an item's weight, so it
can't avoid a set of shingles that weighs more than what may be missing.  Each
item is indexed under such a set, its rarest shingles.  Where a document holds
one of them, all passages around it are compared with the item, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from syncweave.llm.holders import among
from syncweave.llm.words import find_words, mix, pieces, utf8

SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: Items that one pass over the documents looks for; more take more passes.
PASS_ITEMS = 5_000
SCHEMA = "doc_id {doc}, item_id {item}, start bigint, n_words bigint, similarity double"


class ItemIndex:
    """The items of one pass, the weights of their words, and the shingles that lead to them."""

    def __init__(self, ids: list, texts: list[bytes]):
        words = find_words([t.lower() for t in texts])
        hashes, edges = words.hashes(), np.searchsorted(words.text, np.arange(len(texts) + 1))
        each = [hashes[a:b] for a, b in zip(edges[:-1], edges[1:])]
        self.ids, self.lengths = ids, np.diff(edges)
        self.words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, each)]), return_counts=True)
        self.weights = np.log2(1 + len(texts) / np.maximum(counts, 1))
        self.shingles = [self.weighed(h, min(SHINGLE_WORDS, len(h))) for h in each]
        self.shingles = [(keys[at], weights[at]) for keys, weights in self.shingles for at in [np.unique(keys, return_index=True)[1]]]
        held, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(k for k, _ in self.shingles)]), return_counts=True)
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for item, (keys, weights) in enumerate(self.shingles):
            if len(keys):
                order = np.lexsort((-weights, counts[np.searchsorted(held, keys)]))
                missing = (1 - SIMILARITY + 1e-6) * weights.sum()
                chosen = keys[order[:np.searchsorted(np.cumsum(weights[order]), missing, side="right") + 1]]
                found.setdefault(min(SHINGLE_WORDS, int(self.lengths[item])), []).append((chosen, np.full(len(chosen), item)))
        self.leads = {}
        for size, parts in found.items():
            keys, items = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(keys, kind="stable")
            self.leads[size] = keys[order], items[order]

    def weighed(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of a word sequence, each with the weight of its words."""
        if not size or not len(self.words):
            return np.empty(0, np.uint64), np.empty(0)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        each = np.where(self.words[place] == hashes, self.weights[place], np.log2(1 + len(self.ids)))
        return shingles(hashes, size), np.convolve(each, np.ones(size), "valid")

    def best_place(self, item: int, hashes: np.ndarray, length: int) -> tuple[float, int]:
        """Similarity and first word of the passage of ``length`` words that is most like the item."""
        size = min(SHINGLE_WORDS, int(self.lengths[item]))
        keys, weights = self.weighed(hashes, size)
        count, at = length - size + 1, np.arange(len(keys))
        order = np.argsort(keys, kind="stable")
        before = np.full(len(keys), -1)
        again = keys[order[1:]] == keys[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        first = np.maximum(before, at - count) + 1  # a passage counts a repeated shingle once

        def inside(weights: np.ndarray) -> np.ndarray:
            steps = np.bincount(first, weights, len(keys) + 1) - np.bincount(at + 1, weights, len(keys) + 1)
            return np.cumsum(steps)[:len(keys) - count + 1]

        own, own_weights = self.shingles[item]
        same = inside(np.where(among(keys, own), weights, 0.0))
        scores = np.round(same / (own_weights.sum() + inside(weights) - same), 9)
        return float(scores.max()), int(scores.argmax())


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    rolled = np.full(max(len(hashes) - size + 1, 0), size, dtype=np.uint64)
    for i in range(size):
        rolled = mix(rolled + hashes[i:len(rolled) + i])
    return rolled


def find_items(index: ItemIndex, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, item, first word, words, similarity) of the best place of each item in each text."""
    words = find_words([t.lower() for t in texts])
    hashes = words.hashes()
    edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for size, (keys, items) in index.leads.items():
        own = shingles(hashes, size)
        at = np.flatnonzero(among(own, keys))
        at = at[words.text[at] == words.text[at + size - 1]]
        first = np.searchsorted(keys, own[at])
        count = np.searchsorted(keys, own[at], "right") - first
        item = items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.repeat(at, count)
        order = np.lexsort((at, item, words.text[at]))
        at, item = at[order], item[order]
        text = words.text[at]
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at) > index.lengths[item[1:]])
        borders = np.flatnonzero(np.concatenate([[True], apart, [True]])) if len(at) else []
        for a, b in zip(borders[:-1], borders[1:]):
            t, i = int(text[a]), int(item[a])
            length = min(int(index.lengths[i]), int(edges[t + 1] - edges[t]))
            low = max(int(edges[t]), int(at[a]) + size - length)
            score, start = index.best_place(i, hashes[low:min(int(edges[t + 1]), int(at[b - 1]) + length)], length)
            if score >= SIMILARITY and score > best.get((t, i), (0.0,))[0]:
                best[t, i] = score, low + start - int(edges[t])
    return ((t, i, start, int(index.lengths[i]), score) for (t, i), (score, start) in best.items())


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, item_id, start, n_words, similarity) where a document holds an item (item_id, text).

    ``start`` counts words; capitals A-Z and white space don't matter.  Each item
    is reported once per document, at its best place.  Null and empty texts hold
    nothing and are found nowhere; repeated rows are reported each; other columns
    are ignored.  Items are held by every task, at most ``PASS_ITEMS`` at a time.
    """
    known = [(r[0], (r[1] or "").encode()) for r in items.select("item_id", "text").toLocalIterator()]
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    schema = SCHEMA.format(doc=chosen.schema["doc_id"].dataType.simpleString(), item=items.schema["item_id"].dataType.simpleString())

    def search(part: list[tuple]) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([i for i, _ in part], [t for _, t in part])
            for piece in (p for batch in batches for p in pieces(batch, "text")):
                ids = piece["doc_id"].to_pylist()
                if found := [(ids[t], index.ids[i], *rest) for t, i, *rest in find_items(index, utf8(piece["text"]))]:
                    names = ["doc_id", "item_id", "start", "n_words", "similarity"]
                    kinds = [piece.schema.field("doc_id").type, item_type, pa.int64(), pa.int64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

        return chosen.mapInArrow(each, schema)

    parts = [known[i:i + PASS_ITEMS] for i in range(0, len(known), PASS_ITEMS)] or [[]]
    return reduce(DataFrame.unionAll, map(search, parts))
