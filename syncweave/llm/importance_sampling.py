"""Draw the documents that look most like a target collection, by hashed word frequencies.

A word run counts by its bucket.  A bucket gains what its share in the target
exceeds its share in all documents, on a log scale; a document weighs the sum
of its buckets' gains.  Gumbel noise from a hash of the document's id turns the
highest scores into a draw without replacement in proportion to the weights.

The draw never sorts all documents: random pivot keys and exact counts on both
sides of them narrow down the last key that is drawn, and only the winners are
sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.ordinals import ordinal_within
from syncweave.llm.saved import saved
from syncweave.llm.words import pieces, utf8

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
#: Keys compared with every remaining row in one pass of the selection.
PIVOTS = 31
KNOWN_RUNS = 1_000_000
CHUNK_BYTES = 1 << 20
KEY = ["down", "no_id", "doc_id", "place"]

#: Capitals become small letters; all other ASCII characters but letters and digits part words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class RunBuckets(dict):
    """The bucket of every run seen, by the CRC-32 of its bytes."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) > KNOWN_RUNS:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket


def text_buckets(text: bytes, known: RunBuckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all runs of a whole text, about a megabyte at a time."""
    text = text.translate(WORD_BYTES)
    at, before = 0, []
    while at < len(text):
        stop = text.find(b" ", at + CHUNK_BYTES)
        stop = len(text) if stop < 0 else stop
        new = text[at:stop].split()
        runs, words = list(new), before + new
        for n in range(2, longest + 1):
            runs += [b" ".join(words[i:i + n]) for i in range(max(len(before) - n + 1, 0), len(words) - n + 1)]
        yield len(new), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))
        at, before = stop, words[-(longest - 1):] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; one row per task and bucket is exchanged."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = RunBuckets(buckets), np.zeros(buckets, np.int64)
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            for text in utf8(piece["text"]):
                for _, found in text_buckets(text, known, longest):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    found = (texts.select(texts[text_col].cast("string").alias("text")).mapInArrow(each, "bucket bigint, runs bigint")
             .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect())  # at most one row per bucket
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in the target and the source, rounded down."""
    buckets, in_source, in_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_source + buckets) / ((s + 1) * (in_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RunBuckets(len(gains))
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            rows = np.zeros((piece.num_rows, 3), np.int64)
            for row, text in zip(rows, utf8(piece["text"])):
                for words, found in text_buckets(text, known, longest):
                    row += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, rows.T.copy())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(each, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from the first 32 bits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def key_at(rows: DataFrame, wanted: int) -> Column:
    """The key that has exactly ``wanted`` smaller ones among ``rows``, whose keys are all different.

    Every pass takes random keys of the remaining range as pivots, counts the
    rows below each of them, and goes on between the two pivots around the
    wanted place.  A range with no more rows than pivots ends the search.
    """
    kinds = {name: rows.schema[name].dataType for name in KEY}
    key = F.struct(*KEY)
    left, below = rows.select(*KEY), 0
    for turn in range(10_000):
        drawn = left.orderBy(F.xxhash64(F.lit(turn), "place"), "place").limit(PIVOTS).sort(*KEY).collect()
        pivots = [F.struct(*(F.lit(row[name]).cast(kinds[name]).alias(name) for name in KEY)) for row in drawn]
        smaller = [below + n for n in left.agg(*(F.count_if(key < pivot) for pivot in pivots)).first()]
        if wanted in smaller:
            return pivots[smaller.index(wanted)]
        after = sum(n < wanted for n in smaller)  # pivots before the wanted key
        if after:
            left, below = left.where(key > pivots[after - 1]), smaller[after - 1] + 1
        if after < len(pivots):
            left = left.where(key < pivots[after])
    raise RuntimeError("the rows changed while a key was looked for")


def rank_by_importance(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
                       buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight, score, rank) for every document.

    ``rank`` is 1, 2, 3... for the ``percent`` of the documents with at least
    ``min_words`` words that score highest, and null for all others.  Ties go to
    the smaller id, a null id comes last.  A null text has no words.  Repeated
    rows are documents of their own with equal scores.  Without a target, or
    without documents, weights follow from the smoothing alone.  Other columns
    are ignored.  Scores are written to the work folder, so texts are read twice.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest),
                         bucket_counts(target, target_text_col, buckets, longest))
    scored = saved(weigh(docs, gains, id_col, text_col, longest)
                   .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
                   .withColumn("place", F.monotonically_increasing_id()), "importance")
    scored = scored.withColumn("down", -F.col("score")).withColumn("no_id", F.col("doc_id").isNull())
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    won = eligible & (F.struct(*KEY) <= key_at(scored.where(eligible), drawn - 1)) if drawn else F.lit(False)
    ranked = ordinal_within(scored.where(won), [], KEY, "rank", start=1)
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(
        scored.where(~won).withColumn("rank", F.lit(None).cast("bigint")).select(*columns))


def draw_documents(docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The whole rows of the drawn documents; rows that share an id come together."""
    ids = ranked.where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids.drawn_id), "left_semi")
