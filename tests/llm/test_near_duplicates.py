"""Near-duplicate groups against a comparison of all pairs."""

import re

from syncweave.llm.components import connected_components
from syncweave.llm.near_duplicates import near_duplicates
from tests.llm.rows import documents, no_documents, odd_documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {doc: shingles(text) for doc, text, *_ in rows if doc is not None}
    group = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return [(doc, len(shingles(text)), group.get(doc), doc is None or group[doc] == doc) for doc, text, *_ in rows]


def edited(words, *places):
    return " ".join(f"new{i}" if i in places else w for i, w in enumerate(words))


def test_groups_match_all_pairs(spark):
    passage, chain = prose(60, 60), prose(61, 200).split()
    rows = odd_documents()
    rows += [(100 + i, f"{passage} {prose(200 + i, 15 + i)}", None, 0, "") for i in range(25)]  # a shared passage is most of each text
    rows += [(200 + i, edited(chain, *range(0, 5 * i, 5)), None, 0, "") for i in range(20)]  # each is close to the next only
    rows += [(300 + i, edited(chain, 3 + 7 * i % 199).upper(), None, 0, "") for i in range(30)]
    rows += [(400, "a b", None, 0, ""), (401, "A  B", None, 0, ""), (402, "a b c", None, 0, ""), (403, "b a", None, 0, "")]
    frame = spark.createDataFrame(rows, documents(spark).schema).repartition(4)
    got = [tuple(r) for r in near_duplicates(frame).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert near_duplicates(no_documents(spark)).count() == 0


def test_pairs_are_linked_when_only_the_smaller_sketch_is_a_whole_set(spark):
    rows = []
    for i in range(120):
        words, more = prose(5000 + i, 36).split(), prose(6000 + i, 10).split()
        small, large = [(words, words + more), (words[1:], words[1:] + more), (words, words[:-1] + more[:9])][i % 3]
        rows += [(2 * i, " ".join(small), None, 0, ""), (2 * i + 1, " ".join(large), None, 0, "")]
    assert {len(shingles(text)) for _, text, *_ in rows} == {31, 32, 40, 41, 42}
    found = near_duplicates(spark.createDataFrame(rows, documents(spark).schema).repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)
    assert sum(not r.kept for r in found) == 120


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500 + i, 7) for i in range(50)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got[i] == 100 for i in range(101, 141)) and all(got[500 + i] == 7 for i in range(50))
