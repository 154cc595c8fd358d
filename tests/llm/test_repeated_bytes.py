"""Removal of repeated byte strings against a plain search."""

from syncweave.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.rows import documents, no_documents, odd_documents, prose

LAST = 2**63 - 1


def expected(rows):
    first = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], LAST), LAST if doc is None else doc)
    for doc, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < (LAST if doc is None else doc):
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        yield doc, bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), spans


def test_repeated_bytes_match_a_plain_search(spark):
    shared = prose(90, 40)
    rows = odd_documents() + [(700 + i, prose(700 + i, 9) + shared[i:50 + 2 * i] + prose(800 + i, 9), None, 0, "") for i in range(30)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, documents(spark).schema).repartition(5)).collect()
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, sum(x.length for x in r.removed), len(r.removed)) for r in found]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert remove_repeated_bytes(no_documents(spark)).count() == 0


def test_different_strings_with_equal_fingerprints_stay(spark):
    # made up so that the first two bytes and the first fingerprint agree in each pair
    pairs = [("aaabbbabaaaababbbaaabbbaaaabaabbabbaaabbaaabbbbaba", "aaaabbbbbaaabaaabbaabbabbbabaabaabaabbabaaababbbba"),
             ("aaaaaabbaabbbbabbaabbaabaaabaaaaabbabaaaabbbaaabab", "aaaabaaaabaaabaaaababababbababababaaaabababbabbbba"),
             ("ababaabbabbaababaabbabbbbbaabababaaabbbbaaabbababa", "ababbbabaabbbbbabbbaaabbabaababbabababaaaaaabaabab"),
             ("baaaaaabbbbaabbbbbaabaaaaabaaaaabbbabbbabbabbbbbbb", "babbabaaaaabababababaaaaaaaabbaaabaaabaaaababbabbb")]
    texts = [t for pair in pairs for t in pair]
    rows = [(i, t, None, 0, "") for i, t in enumerate(texts)] + [(100 + i, f"{t[:49]}{i}" + prose(i, 9), None, 0, "") for i, t in enumerate(texts)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, documents(spark).schema)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {doc: text for doc, text, *_ in rows}
