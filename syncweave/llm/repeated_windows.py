"""Cut passages that an earlier document already holds, by hashes of fixed-length word windows.

Every run of ``size`` consecutive words gets a Rabin-Karp hash.  Spark brings
equal hashes together, and each document learns which of its windows also start
in a document with a smaller id.  Such windows overlap or touch and merge into
maximal intervals of words, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from syncweave.llm import holders
from syncweave.llm.intervals import covered, intervals
from syncweave.llm.words import find_words, pieces, utf8

WINDOW_WORDS = 13
TASK_WINDOWS = 2_000_000
RESULT = "doc_id bigint, text string, n_words bigint, removed array<struct<start:bigint,length:bigint>>"
ARROW_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def as_result(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(ARROW_RESULT)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_RESULT)], schema=ARROW_RESULT)


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            size: int = WINDOW_WORDS) -> DataFrame:
    """Return each document's remaining words and the intervals of words that were removed.

    A window counts as repeated when the same words also start in a document
    with a smaller id; windows are judged on the input texts.  ``text`` holds
    the remaining words joined by one space.  A null text has no words and stays
    an empty text; texts shorter than a window lose nothing; rows that repeat an
    id don't count as earlier than each other; a row without an id counts as the
    last document.  Other columns are ignored.
    """
    groups = holders.group_count(docs, text_col)
    splitters = holders.even_splitters(groups)
    chosen = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in (piece for batch in batches for piece in pieces(batch, "text")):
            words = find_words(utf8(batch["text"]))
            found, at = words.windows(words.hashes(), size)
            keys.append(found)
            ids.append(holders.doc_ids(batch["doc_id"])[words.text[at]])
            held += len(found)
            if held >= TASK_WINDOWS:
                yield from holders.settle(np.concatenate(keys), np.concatenate(ids), splitters)
                keys, ids, held = [], [], 0
        if held:
            yield from holders.settle(np.concatenate(keys), np.concatenate(ids), splitters)

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        known = holders.told_pairs(told)
        return pa.concat_tables([as_result([]), *(cut_piece(p, known) for p in holders.stored_texts(texts))])

    def cut_piece(texts: pa.Table, known: np.ndarray) -> pa.Table:
        ids, raw = holders.doc_ids(texts["doc_id"]), utf8(texts["text"])
        words = find_words(raw)
        keys, at = words.windows(words.hashes(), size)
        first_word = np.searchsorted(words.text, np.arange(len(raw) + 1))
        at = at[holders.among(holders.pairs(keys, ids[words.text[at]]), known)]
        first_window = np.searchsorted(at, first_word)
        rows = []
        for i, doc in enumerate(texts["doc_id"].to_pylist()):
            repeated = at[first_window[i]:first_window[i + 1]] - first_word[i]
            gone = covered(repeated, size, first_word[i + 1] - first_word[i])
            left = raw[i].split()
            if len(repeated):
                left = [left[k] for k in np.flatnonzero(~gone)]
            rows.append((doc, b" ".join(left).decode(), len(gone), intervals(gone)))
        return as_result(rows)

    told = holders.answers(chosen.mapInArrow(windows, holders.BLOCK_SCHEMA), groups)
    return holders.grouped_texts(chosen, groups).groupBy("part").cogroup(told.groupBy("part")).applyInArrow(cut, RESULT)
