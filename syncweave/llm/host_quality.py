"""Quality rules on documents, with verdicts on the hosts that they come from.

Rules count plain facts of each whole text.  Their failures are added up by host
and turned into a failure rate, which is shrunk towards the corpus by a beta
prior fitted to all hosts: a host with three documents isn't condemned for two
failures.  Faults that are tolerated in a document of an ordinary host are not
tolerated in one of a bad host; a document without fault is always kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.llm.words import IS_SPACE, find_words, pieces, utf8
from syncweave.session import work_dir

MIN_WORDS = 50
REPEAT_WINDOW = 3
MAX_REPEAT_PERCENT = 50
#: Faults that count against the host: share of words, in percent.
SYMBOL_PERCENT, DUPLICATE_LINE_PERCENT = 10, 30
BAD_HOST_RATE = 0.5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def count_texts(texts: list[bytes]) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    words = find_words(texts)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letters = ((words.data & 0xC0) != 0x80) & ~IS_SPACE[words.data]
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])
    keys, at = words.windows(words.hashes(), REPEAT_WINDOW)
    order = np.lexsort((keys, words.text[at]))
    same = np.concatenate([[False], (keys[order][1:] == keys[order][:-1]) & (np.diff(words.text[at][order]) == 0), [False]])
    repeated = at[order[(same[1:] | same[:-1])[:len(order)]]]
    in_repeat = np.zeros(len(words.starts), dtype=bool)
    for i in range(REPEAT_WINDOW):
        in_repeat[repeated + i] = True
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    size = len(texts)
    return np.stack([np.bincount(words.text, minlength=size), total(letters), total(SYMBOLS[words.data]),
                     [len(x) for x in lines], [len(x) - len(set(x)) for x in lines],
                     np.bincount(words.text[in_repeat], minlength=size)], axis=1).astype(np.int64)


def text_counts(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[host_col].cast("string").alias("host"),
                         docs[text_col].cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text")):
            counts = count_texts(utf8(piece["text"]))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["host"], *(pa.array(c) for c in counts.T)],
                                             ["doc_id", "host", *COUNTS])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(each, f"doc_id {kind}, host string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def faulty() -> Column:
    return (base_failed() | (100 * F.col("n_symbols") > SYMBOL_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > DUPLICATE_LINE_PERCENT * F.col("n_lines")))


def host_rates(counts: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior with the mean and spread of all hosts' rates.

    The prior is fitted by moments over documents, so hosts weigh by their size.
    Where all hosts have the same rate, that rate holds for all.
    """
    hosts = counts.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("faulty").cast("bigint")).alias("n_faulty"))
    rate = F.col("n_faulty") / F.col("n_docs")
    weight = F.sum("n_docs")
    m, square, docs, n_hosts = hosts.agg(F.sum("n_faulty") / weight, F.sum(rate * rate * F.col("n_docs")) / weight,
                                         weight, F.count(F.lit(1))).first()
    if not docs:
        return hosts.withColumn("fault_rate", F.lit(0.0))
    noise = m * (1 - m) * n_hosts / docs  # the spread that chance alone gives
    spread = max(square - m * m - noise, 1e-6)
    strength = max(m * (1 - m) / spread - 1, 2.0)  # never weaker than a uniform prior
    return hosts.withColumn("fault_rate", (F.col("n_faulty") + m * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                    bad_host_rate: float = BAD_HOST_RATE) -> DataFrame:
    """Return each document's counts, its host's fault rate, ``base_failed`` and ``kept``.

    A document is rejected if it fails a base rule (under 50 words, or over half
    of its words in repeated three-word windows), or if it has any fault and its
    host's shrunk fault rate is above ``bad_host_rate``.  A null text has no
    words and fails; documents without a host form one host; repeated rows are
    judged alike and kept; other columns are ignored.  The counts are written to
    the checkpoint folder, so that texts are read once.
    """
    work_dir(docs.sparkSession)
    counts = text_counts(docs, id_col, host_col, text_col).withColumn("faulty", faulty()).checkpoint()
    rates = host_rates(counts).select(F.col("host").alias("rated"), "n_docs", "fault_rate")
    bad = F.coalesce(F.col("fault_rate") > bad_host_rate, F.lit(False))
    return (counts.join(rates, counts.host.eqNullSafe(rates.rated), "left").drop("rated")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("faulty") & bad)))
