"""Benchmark items in documents, and the pipeline that uses all operators."""

import re

import corpus_pipeline
from syncweave.llm.decontamination import benchmark_leaks
from tests.llm.rows import no_documents, prose


def test_whole_and_slightly_changed_items_are_found(spark):
    items = [(i, prose(1000 + i, 14 + i)) for i in range(46)] + [(90, None), (91, ""), (92, "q w e")]
    rows = [(i, f"{prose(i, 31 + i)}\n{re.sub('[a-z]', lambda m: m[0].upper(), text).replace(' ', '  ')} {prose(i + 500, 40)}", 0) for i, text in items[:46]]
    changed = items[40][1].split()
    changed[2] = "other"
    rows += [(200, prose(7, 90) + " " + " ".join(changed) + " " + prose(8, 9), 0), (201, items[3][1], 0), (202, None, 0), (203, "", 0)]
    rows += [(300 + i, prose(3000 + i, 300), 0) for i in range(60)] + [(400, " ".join(items[30][1].split()[:12]) + " " + prose(9, 50), 0)]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string, start int").repartition(3),
                            spark.createDataFrame(items, "item_id int, text string")).collect()
    got = {(r.doc_id, r.item_id): (r.start, r.n_words) for r in found}
    start, size = got.pop((200, 40))
    assert abs(start - 90) <= 3 and size == 54  # the changed word may lie outside the best place
    want = {(i, i): (31 + i, 14 + i) for i in range(46)} | {(201, 3): (0, 17)}
    assert got == want
    none = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_leaks(no_documents(spark), none).count() == 0
    assert benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string, start int"), none).count() == 0


def similarity(a, b):
    a, b = ({tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_every_changed_item_that_is_still_similar_is_found(spark):
    items = {i: [f"w{i}x{k}" for k in range(30 + 2 * i)] for i in range(90)}
    rows, want = [], set()
    for i, words in items.items():
        for kind, (gone, new) in enumerate([(1, 1), (2, 2), (3, 3), (12, 12), (0, 1), (4, 0), (0, 9)]):
            at = len(words) // 2 + kind
            text = [f"a{k}" for k in range(37)] + words[:at] + [f"new{k}" for k in range(new)] + words[at + gone:] + [f"b{k}" for k in range(41)]
            rows.append((10 * i + kind, " ".join(text)))
            if max(similarity(words, text[s:s + len(words)]) for s in range(len(text) - len(words) + 1)) >= 0.75:
                want.add((10 * i + kind, i))
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id int, text string"),
                            spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")).collect()
    assert len(want) > 400 and {(r.doc_id, r.item_id) for r in found} == want


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    leak, good = prose(1, 30), [prose(100 + i, 120) for i in range(12)]
    texts = [*good, good[0], good[1] + " end", "too short", good[2][:300] + prose(50, 100), leak + " " + prose(51, 90), None]
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(12), 15}
    assert all(r.ids for r in packed)


def test_pipeline_judges_rows_without_an_id_or_with_a_repeated_one_by_their_own_text(spark, scratch):
    leak, other, good = prose(1, 30), prose(2, 30), [prose(100 + i, 120) for i in range(6)]
    rows = [(None, good[0]), (None, "too short"), (7, good[1]), (7, good[2]), (7, "too short"), (8, good[3]), (8, good[3]),
            (None, other + " " + prose(51, 90)), (9, good[4]), (9, leak + " " + prose(52, 90)), (2, good[5]), (1, good[5] + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, leak), (2, other)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    got = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
    assert got == sorted([(0, good[0]), (7, good[1]), (7, good[2]), (8, good[3]), (9, good[4]), (1, good[5] + " end")])


def test_stages_keep_columns_with_working_names_and_odd_characters(spark):
    passage = prose(50, 30)
    texts = {1: f"{prose(51, 60)} � {passage}", 2: f"{prose(52, 60)} �", 3: f"{prose(53, 60)}é{passage}中", 4: passage}
    rows = [(i, t, len(t), "s", 7, "k", 1.5) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, *rows[1][1:])],
                                 "doc_id bigint, text string, n_chars bigint, source string, row_key int, kept string, carried double")
    stages = dict(corpus_pipeline.STAGES)
    cut = stages["repeated passages"](spark, docs, "")
    got = {r.doc_id: r for r in cut.collect()}
    assert got[1].text == texts[1] and got[2].text == texts[2]
    assert got[3].text.startswith(prose(53, 60)) and passage not in got[3].text and "�" not in got[3].text
    assert 4 not in got and None not in got and all((r.row_key, r.kept, r.carried, r.n_chars) == (7, "k", 1.5, len(r.text)) for r in got.values())
    assert len(cut.columns) == len(docs.columns) + 1
    kept = stages["quality rules"](spark, docs.where("doc_id < 4 OR doc_id IS NULL"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, None}  # rows with one row_key are judged each by their own text


def test_short_texts_alone_and_empty_tables_pass_all_stages(spark, scratch):
    schema = "doc_id bigint, text string, source string, n_chars bigint"
    spark.createDataFrame([(1, "words for a benchmark item that nobody has")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for rows in ([], [(1, None, None, None)], [(1, "", "s", 0)], [(1, "two words", "s", 9)]):
        docs = spark.createDataFrame(rows, schema).coalesce(1)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch).count() <= len(rows)
