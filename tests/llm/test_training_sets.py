"""Resampling, fill-in-the-middle examples and web archives against plain versions, over small odd tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import zstandard

from syncweave.llm.fill_in_middle import fill_in_middle, restore_documents
from syncweave.llm.importance_sampling import draw_documents, rank_by_importance
from syncweave.llm.web_archives import parse, read_archives, read_frames, write_archives
from tests.llm.rows import documents, no_documents, odd_documents, prose


def order(row):
    return tuple((x is not None, str(x)) for x in row)


def runs_of(text, longest):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_ranks(rows, target, buckets, longest, percent):
    bucket = lambda run: zlib.crc32(run) % buckets
    source, wanted = (Counter(bucket(r) for t in texts for r in runs_of(t, longest)[1])
                      for texts in ([row[1] for row in rows], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
    scored = []
    for doc, text, *_ in rows:
        words, runs = runs_of(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs)
        scored.append((doc, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    best = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = len(best) * percent // 100
    return ([(*r, i + 1) for i, r in enumerate(best[:drawn])] + [(*r, None) for r in best[drawn:]]
            + [(*r, None) for r in scored if r[1] < 20])


@pytest.mark.parametrize("buckets,longest,percent", [(10_000, 1, 10), (50, 2, 60), (7, 3, 100), (100, 1, 0)])
def test_ranks_match_a_full_sort(spark, buckets, longest, percent):
    rows = odd_documents() + [(1000 + i, "AB," + prose(i, 15 + i % 20), None, 0, "") for i in range(150)]
    target = [prose(i, 40) for i in range(60, 90)] + [None, ""]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, weight string, rank int, place string").repartition(3)
    found = rank_by_importance(frame, spark.createDataFrame([(t,) for t in target], "text string"),
                               buckets=buckets, longest=longest, percent=percent)
    want = expected_ranks(rows, target, buckets, longest, percent)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)
    ids = {r[0] for r in want if r[-1]}
    assert {r.doc_id for r in draw_documents(frame, found).collect()} == ids


def test_long_texts_are_weighed_whole_and_empty_tables_give_none(spark):
    text = prose(1, 400_000)
    frame = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = rank_by_importance(frame, frame, longest=2, percent=100).first()
    words, runs = runs_of(text, 2)
    assert (row.n_words, row.n_features, row.rank) == (len(words), len(runs), 1)
    assert rank_by_importance(no_documents(spark), no_documents(spark)).count() == 0


def expected_example(doc, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_and_give_back_every_text(spark):
    more = ["<P", "<", ">P<S", "a<M>b", "<p>x</p> <S", "né́e 中文字 🙂🙂 x1y2\x00\r\n", "word", "é", "1234", prose(5, 700_000)]
    rows = odd_documents() + [(2000 + 10 * k + i, t, None, 0, "") for k in range(9) for i, t in enumerate(more[:9] + more[9:] * (k == 0))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, form string, draw0 int, restored string").repartition(3)
    examples = fill_in_middle(frame)
    assert sorted(map(tuple, examples.collect()), key=order) == sorted((expected_example(*r[:2]) for r in rows), key=order)
    back = restore_documents(examples).select("doc_id", "restored").collect()
    assert sorted(map(tuple, back), key=order) == sorted(((r[0], r[1] or "") for r in rows), key=order)
    assert restore_documents(fill_in_middle(no_documents(spark))).count() == 0


def odd_pages():
    shared, short = "<p>" + prose(1, 60), "<p>short"
    pages = [(5, "http://a/?q=1 2\r\nWARC-Type: x", shared), (3, "http://é/", shared), (9, None, shared), (9, None, shared), (3, "http://é/", shared),
             (1, "http://b/", short), (2, "http://b/", short), (4, "", None), (6, "u", ""), (None, None, shared), (None, "n", prose(2, 50)),
             (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 9), (8, "u", prose(3, 900_000))]
    return pages + [(100 + i, f"http://c/{i}", shared if i % 2 else f"<html><body>{prose(i, 50)}</body></html>") for i in range(80)]


@pytest.mark.parametrize("archive_bytes", [1 << 30, 300_000])
def test_archives_give_back_every_page(spark, scratch, archive_bytes):
    rows = odd_pages()
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id bigint, url string, html string, digest string, payload int")
    write_archives(frame.repartition(3), f"{scratch}/warc", archive_bytes=archive_bytes)
    first = {}
    for page_id, _, html in rows:
        first[html] = min(first.get(html, math.inf), math.inf if page_id is None else page_id)
    want = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != (math.inf if page_id is None else page_id)
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     first[html] if again else None, None if again else data, None))
    found = read_archives(spark, f"{scratch}/warc")
    got = [(r.page_id and int(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to),
            None if r.payload is None else bytes(r.payload), r.problem) for r in found.collect()]
    assert sorted(got, key=order) == sorted(want, key=order)
    assert {r.url for r in found.where("page_id in ('5', '3')").collect()} == {"http://a/?q=1%202%0D%0AWARC-Type:%20x", "http://é/"}


def test_an_empty_table_gives_archives_without_records(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id int, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_damaged_archives_are_reported():
    # Records made up for the test: each breaks one rule of the format.
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    row = parse(good, None)
    assert (row["page_id"], row["payload"], row["problem"]) == ("1", b"hi", None)
    broken = {"not a WARC": good[5:], "missing warc-date": good.replace(b"WARC-Date", b"Date"), "block of 2": good.replace(b": 2\r", b": 3\r"),
              "payload differs": good.replace(b"Content-", b"WARC-Payload-Digest: sha256:00\r\nContent-")}
    for told, item in broken.items():
        assert parse(item, None)["problem"].startswith(told)
    whole = pack(good) + pack(good)
    assert [(i, p) for i, p in read_frames(memoryview(whole))] == [(good, None)] * 2
    assert [p for _, p in read_frames(memoryview(whole[:-4]))] == [None, "archive ends inside a record"]
    assert [p is None for _, p in read_frames(memoryview(pack(good) + b"junk" * 9 + pack(good)))] == [True, False]
    trained = zstandard.train_dictionary(1024, [prose(i, 80).encode() for i in range(100)]).as_bytes()
    written = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained)).compress(good)
    for content in (trained, pack(trained)):
        lead = b"\x5d\x2a\x4d\x18" + len(content).to_bytes(4, "little") + content
        assert list(read_frames(memoryview(lead + written))) == [(good, None)]
