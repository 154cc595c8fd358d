"""Group documents whose five-word shingles mostly agree, by bottom-k sketches.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest.  Documents with equal shingle sets count as one from the start.  Two
similar documents share most of their sketches, so one of the rarer shared values
must be among the rarest few of both: only those are kept as inverted lists, and
passages that much of the corpus shares drop out.  Every document of a list is
compared with the first one, its hub: the union of two sketches estimates their
similarity, and the full shingle sets decide.  What is similar to the hub needs
no further pairs.  Where members are left over, those of related hubs are compared
with each other in blocks of bounded size, which return groups and not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.llm.components import connected_components
from syncweave.llm.saved import saved
from syncweave.llm.words import find_words, pieces, utf8

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Hubs this similar are followed up together.
RELATED_PERCENT = 50
SKETCH = 32
#: Similar documents share 24 of 32 values on average; fewer than 12 happens once in millions of pairs.
SHARED = 12
#: A document whose sketch is its whole set shares at least so much of it with the sketch of a similar larger one:
#: their union has at most SKETCH / 0.75 shingles, and no more than a quarter of them are not in both.
SHARED_WITH_LARGER = SKETCH - SKETCH * (100 - SIMILAR_PERCENT) // SIMILAR_PERCENT
#: Estimates under this are over four standard errors below the limit.
LEAST_ESTIMATE = 0.4
BLOCK_DOCS, BLOCK_SHINGLES, COLUMNS = 256, 1 << 18, 4096
SKETCHES = "doc_id bigint, n_shingles bigint, content binary, sketch array<bigint>"


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct 63-bit shingle hashes of each text, A-Z as a-z.

    A text with fewer than five words has its whole sequence as one shingle.
    """
    words = find_words([t.lower() for t in texts])
    hashes = words.hashes()
    counts = np.bincount(words.text, minlength=len(texts))
    found = [words.windows(hashes, SHINGLE_WORDS)]
    for size in range(1, SHINGLE_WORDS):
        if (counts == size).any():
            keys, at = words.windows(hashes, size)
            short = counts[words.text[at]] == size
            found.append((keys[short] + np.uint64(size), at[short]))
    keys, text = np.concatenate([k for k, _ in found]) >> np.uint64(1), words.text[np.concatenate([a for _, a in found])]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[new], text[new]
    return np.split(keys, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, digest of the whole set and bottom-k sketch of each document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            sets = shingle_sets(utf8(piece["text"]))
            yield pa.RecordBatch.from_arrays([
                piece["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:SKETCH].astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "sketch"])

    return docs.mapInArrow(each, SKETCHES)


def rare_values(sets: DataFrame) -> DataFrame:
    """Inverted lists (value, doc_id, n_shingles) of the values that similar documents can't avoid to share."""
    values = sets.select("doc_id", "n_shingles", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = values.join(common, "value")
    need = F.when(F.col("n_shingles") > SKETCH, SHARED).otherwise(
        F.least(F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100), F.lit(SHARED_WITH_LARGER)))
    own = Window.partitionBy("doc_id")
    alone = F.col("k") - F.count(F.lit(1)).over(own)
    return (shared.withColumn("rank", alone + F.row_number().over(own.orderBy("held", "value")))
            .where(F.col("rank") <= F.col("k") - need + 1).select("value", "doc_id", "n_shingles"))


def near_size(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR_PERCENT


def full_sets(texts: DataFrame) -> DataFrame:
    """(doc_id, shingles): the whole shingle set of each document as sorted 64-bit integers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            sets = pa.array([s.tobytes() for s in shingle_sets(utf8(piece["text"]))], pa.binary())
            yield pa.RecordBatch.from_arrays([piece["doc_id"], sets], ["doc_id", "shingles"])

    return texts.mapInArrow(each, "doc_id bigint, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """(a, b, linked) for the pairs that are related at least, by sketch estimate first and then by full sets."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = (pairs.join(side("a"), "a").join(side("b"), "b").where(both >= LEAST_ESTIMATE * F.size(union)).select("a", "b"))
    whole = lambda name: full.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, related = [], []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                same = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * same >= SIMILAR_PERCENT * (len(a) + len(b) - same))
                related.append(100 * same >= RELATED_PERCENT * (len(a) + len(b) - same))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.bool_())],
                                             ["a", "b", "linked"]).filter(pa.array(related, pa.bool_()))

    return likely.join(whole("b"), "b").join(whole("a"), "a").select("a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint, linked boolean")


def similarity_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that similar sets lead to."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)[held[column] > 1]
    column = np.unique(column[held[column] > 1], return_inverse=True)[1]
    order = np.argsort(column)
    row, column = row[order], column[order]
    same = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held_by = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held_by[row[a:b], column[a:b] - start] = 1
        same += held_by @ held_by.T
    linked = 100 * same >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None] - same)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(linked, group[None], len(sets)).min(axis=1)
        if (lower == group).all():
            return group
        group = lower[lower]


def follow_up(stars: DataFrame, pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """Links (a, b) among the members of hubs that the hubs' own links leave in several groups.

    Members are dealt into blocks, and each pair of blocks meets in one group of
    bounded size.
    """
    hubs = connected_components(pairs).select(F.col("node").alias("a"), F.col("component").alias("related"))
    groups = connected_components(pairs.where("linked")).select(F.col("node").alias("doc_id"), "component")
    members = (stars.join(hubs, "a", "left").select(F.coalesce("related", "a").alias("hub"), F.col("b").alias("doc_id")).distinct()
               .join(sets.select("doc_id", "n_shingles"), "doc_id").join(groups, "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCS)).cast("int")
    open_hubs = members.groupBy("hub").agg(blocks.alias("blocks"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    dealt = (members.select("hub", "doc_id").join(open_hubs.select("hub", "blocks"), "hub")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        docs = table["doc_id"].to_numpy()
        first = docs[similarity_groups([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])]
        joined = first != docs
        return pa.table({"a": first[joined], "b": docs[joined]})

    return dealt.join(full, "doc_id").groupBy("hub", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    0.75 or more; a component is all that links reach, named by its smallest
    id, and that document is kept.  Texts without words, and rows without an
    id, are linked with nothing and kept.  Rows that repeat an id are returned
    as often as they occur.  Other columns are ignored.
    """
    chosen = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    sets = saved(sketches(chosen), "sketches")
    classes = saved(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    lists = saved(rare_values(classes), "lists")
    listed = lists.select("doc_id").distinct()
    full = saved(full_sets(chosen.join(listed, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "shingles")

    hubs = lists.groupBy("value").agg(F.min_by(F.struct("doc_id", "n_shingles"), "doc_id").alias("hub"))
    stars = saved(lists.join(hubs, "value").where("doc_id <> hub.doc_id")
                  .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"),
                          near_size(F.col("n_shingles"), F.col("hub.n_shingles")).alias("near")).distinct(), "stars")
    pairs = saved(similar_pairs(stars.where("near").select("a", "b"), classes, full), "similar")
    groups = connected_components(pairs.where("linked").select("a", "b").union(follow_up(stars, pairs, classes, full)))

    firsts = classes.select("content", F.col("doc_id").alias("first"))
    named = firsts.join(groups, firsts["first"] == groups.node, "left").select(
        "content", F.coalesce("component", "first").alias("component"))
    out = sets.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("content")).alias("content"))
    return out.join(named, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))
