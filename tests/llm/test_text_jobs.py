"""Text operators against plain versions of the same rules, over small odd tables."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from syncweave.llm.host_quality import judge_documents
from syncweave.llm.license_scan import notices, scan_licenses
from syncweave.llm.main_text import content_side, extract, main_text
from syncweave.llm.packing import VOCABULARY, pack_documents
from syncweave.llm.repeated_windows import remove_repeated_windows
from tests.llm.rows import documents, no_documents, odd_documents

LAST = 2**63 - 1


def order(row):
    return tuple((x is not None, str(x)) for x in row)


def expected_windows(rows, size):
    first = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, LAST), LAST if doc is None else doc)
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < (LAST if doc is None else doc):
                gone.update(range(i, i + size))
        yield doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)


def test_repeated_windows_match_a_plain_search(spark):
    found = remove_repeated_windows(documents(spark)).collect()
    got = [(r.doc_id, r.text, r.n_words, sum(x.length for x in r.removed)) for r in found]
    assert sorted(got, key=order) == sorted(expected_windows(odd_documents(), 13), key=order)
    assert remove_repeated_windows(no_documents(spark)).count() == 0


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_document_counts_match_a_plain_count(spark):
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in judge_documents(documents(spark)).collect()]
    want = []
    for doc, text, *_ in odd_documents():
        counts = expected_counts(text)
        want.append((doc, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    assert sorted(got, key=order) == sorted(want, key=order)
    assert judge_documents(no_documents(spark)).count() == 0


def test_a_bad_host_loses_faulty_documents_but_no_clean_one(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    symbols = " ".join(f"word{i}" + "#" * (i % 4 == 0) for i in range(80))
    rows = [(i, symbols, "bad") for i in range(60)] + [(60, clean, "bad")]
    rows += [(100 + i, clean, f"good{i % 7}") for i in range(300)] + [(500, symbols, "good1"), (501, symbols, "new")]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert not any(kept[i] for i in range(60))
    assert all(kept[i] for i in kept if i >= 60)  # one fault in a host with few documents proves little


def test_packed_pieces_give_back_every_document(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = odd_documents() + [(900, "It's <|endoftext|> a<|startoftext|>b ''s e\u0301 \u0301x \u03a3\u03a3 I'LL 123", None, 0, ""),
                              (901, "word " * 9000, None, 0, "")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string, part int, keys string")
                            .repartition(2), size=256).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id].append((p.start, p.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == 256 or at & (at - 1) == 0
    want = defaultdict(bytes)
    for doc, text, *_ in sorted(rows, key=order):
        want[doc] += np.array(reference.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert {d: sorted(b"".join(i for _, i in sorted(p))) for d, p in docs.items()} == {d: sorted(b) for d, b in want.items()}
    single = [d for d, n in Counter(r[0] for r in rows).items() if n == 1]
    assert all(b"".join(i for _, i in sorted(docs[d])) == want[d] for d in single)
    assert pack_documents(no_documents(spark)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><h2>Site</h2></header><nav><ul><li><a href="/x">Menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p>First <b>bold</b>
 line<br>here &lt;x&gt;.<p>Second.<script>var t="</p>";</script><div class="ad">Buy now</div><ul><li>one<li>two</ul>
<aside>Also read</aside><form><label>Mail</label><input></form><p>Last &copy; a < b</p>
<section id="comments"><p>Nice post, I liked reading it a lot, and so will you when you read it.</p></section></article>
<div class="sidebar"><p>Side</p></div><footer>&copy; site</footer><!-- end </body></html>"""


def test_main_text_keeps_the_article_only(spark):
    want = "Head & tail\nFirst bold line here <x>.\nSecond.\none\ntwo\nLast \u00a9 a < b"
    assert extract(PAGE) == want
    assert [extract(x) for x in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4
    plain = "A long paragraph of running text that has no links in it and goes on for a while, as articles do. "
    assert extract(f"<div><a href=x>Home</a></div><div><p>{plain * 2}</p><p>Short.</p><p>{plain * 2}</p></div>") == (
        f"{(plain * 2).strip()}\nShort.\n{(plain * 2).strip()}")
    rows = spark.createDataFrame([(1, "u", PAGE, "t"), (1, "u", PAGE, "t"), (None, None, None, None)],
                                 "page_id int, url string, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in main_text(rows).collect()) == [(0, ""), (1, want), (1, want)]
    assert main_text(rows.limit(0)).count() == 0


def test_text_and_neighbours_outweigh_tags_and_class_names():
    line = "A paragraph of running text without links that goes on for a while, as the text of articles does, and then ends. "
    body = f"<h1>Title</h1><p>{line * 3}</p><p>Short.</p><p>{line * 2}</p>"
    want = f"Title\n{(line * 3).strip()}\nShort.\n{(line * 2).strip()}"
    menu = "<nav><a href=/>Home</a></nav>"
    cards = "".join(f'<article class="card"><h3><a href="/{i}">Post {i}</a></h3><p>What post {i} is about.</p></article>' for i in range(6))
    assert extract(f"<body>{menu}<div>{body}</div>{cards}<footer>About us</footer></body>") == want
    assert extract(f'<body>{menu}<div class="content with-sidebar"><article>{body}</article><div class="sidebar">Side</div></div></body>') == want
    widgets = body.replace("<p>", '<div class="elementor-widget"><p>').replace("</p>", "</p></div>")
    assert extract(f'<body>{menu}<div class="elementor-widget">{body}</div></body>') == want
    assert extract(f"<body>{menu}<div>{widgets}</div></body>") == want


def test_the_cut_is_minimal():
    pick = np.random.default_rng(0)
    for _ in range(60):
        n = int(pick.integers(1, 8))
        kept, dropped = pick.integers(0, 9, n).tolist(), pick.integers(0, 9, n).tolist()
        ties = [(a, b, int(pick.integers(1, 5))) for a in range(n) for b in range(a + 1, n) if pick.random() < 0.5]
        cost = lambda side: (sum(k for k, s in zip(kept, side) if not s) + sum(d for d, s in zip(dropped, side) if s)
                             + sum(w for a, b, w in ties if side[a] != side[b]))
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(content_side(kept, dropped, ties)) == best


def test_license_notices_are_told_apart_by_their_words(spark):
    texts = {1: "Prose about a driving licence and nothing else.\nLicensed under CC BY-NC 4.0.\nmore", 2: "Licensed under CC BY 4.0.",
             3: "This work is licensed under the GNU General Public License, version 2.", 4: None, 5: "", 6: "Released under the MIT License"}
    frame = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id int, text string, license string")
    got = sorted((r.doc_id, r.line, r.license) for r in scan_licenses(frame).collect())
    assert got == [(1, 1, "CC-BY-NC-4.0"), (2, 0, "CC-BY-4.0"), (3, 0, "GPL-2.0"), (6, 0, "MIT")]
    assert scan_licenses(frame.limit(0)).count() == 0


def test_license_notices_are_found_inside_paragraphs_and_across_lines():
    prose = "The tool reads tables and writes them again, which takes a while when they are large and less when they are small. "
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies."""
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    named = lambda text: [(line, name) for line, name, *_ in notices(text)]
    assert named(prose * 2 + "Released under the MIT License. " + prose) == [(0, "MIT")]
    assert named(prose[:-2] + " and is released under the MIT License and " + prose) == [(0, "MIT")]
    assert named(f"Title\n\n# {mit}\n") == [(2, "MIT")]
    assert named(f"/*\n * {bsd}\n */") == [(1, "BSD-3-Clause")]
    assert named(gpl) == [(1, "GPL-3.0")]
    assert named("Licensed under the MIT License.\nLicensed under CC BY 4.0.") == [(0, "MIT"), (1, "CC-BY-4.0")]
    for other in ("the Artistic License", "the BSD 4-Clause License", "CC BY 3.0", "the Apache License, Version 1.1"):
        assert named(f"Licensed under {other}.") == [(0, "unknown")]


def test_license_tags_and_short_mentions_are_named():
    named = lambda text: [name for _, name, *_ in notices(text)]
    assert named("// SPDX-License-Identifier: MIT\n/* SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) */") == [
        "MIT", "GPL-2.0-only WITH Classpath-exception-2.0"]
    for text, name in (("MIT License", "MIT"), ("Licensed under Apache 2.0", "Apache-2.0"), ("Licensed under the ISC License.", "ISC"),
                       ("Licensed under the BSD 2-Clause License.", "BSD-2-Clause"),
                       ("Distributed under the terms of the MIT license.", "MIT")):
        assert named(text) == [name], text
    assert named("It is licensed under the MIT License and the Apache License 2.0 at your choice.") == ["MIT", "Apache-2.0"]
    assert named("The MIT lab got a license to build.") == []


def test_quotes_open_only_behind_an_equals_sign():
    line = "A paragraph of running text without links that goes on for a while, as the text of articles does, and then ends."
    page = f"<p data-x=it's>{line}</p><p>Don't stop. {line}</p><p title=\"a > b's\" lang = 'e>n'>{line}</p>"
    assert extract(page) == f"{line}\nDon't stop. {line}\n{line}"


def test_an_article_keeps_its_title_but_not_the_rest_of_its_header():
    line = "A paragraph of running text without links that goes on for a while, as the text of articles does, and then ends. "
    page = ("<header><h2>Site</h2></header><article><header class=top><div><h1>Own title</h1></div><p>By A. Writer</p></header>"
            f"<p>{line * 3}</p></article>")
    assert extract(page) == f"Own title\n{(line * 3).strip()}"


def test_time_grows_in_proportion_to_nested_elements():
    def seconds(depth):
        page = "".join(f"<div>text {i}</i>" for i in range(depth)) + "</section>" * depth
        start = time.process_time()
        extract(page)
        return time.process_time() - start

    assert seconds(16_000) < 10 * max(seconds(4_000), 0.05)
