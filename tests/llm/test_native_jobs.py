"""URL rules and chat formatting, which run on DataFrame functions alone."""

import hashlib
import random
import re
import time
from itertools import combinations

from pyspark.sql import functions as F

from syncweave.llm.chat_examples import conversation_digests, read_back, training_examples
from syncweave.llm.url_rules import judge_urls


def test_listed_rules_take_the_longest_fit(spark):
    urls = {1: "http://WWW.Example.com/en/1", 2: "http://m.example.com/en/", 3: "x://a.net/es/1?q", 4: "x://anet/es/", 5: None,
            6: "example.com/en/", 7: "http://example.com?x=/en/", 8: "http://notexample.com/en/", 9: "", 10: "a://b.net/fr#/es/"}
    pages = spark.createDataFrame([(k, v, "r") for k, v in urls.items()], "page_id int, url string, rule string")
    none = spark.createDataFrame([], "url string, blocked boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, none).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/", "example.com/en/", "block"),
        3: ("a.net", "/es/1", "net/es/", "block"), 4: ("anet", "/es/", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"), 8: ("notexample.com", "/en/", "com/", "allow"),
        9: ("", "", None, "allow"), 10: ("b.net", "/fr", None, "allow")}
    assert judge_urls(pages.limit(0), none).count() == 0


def test_mined_rules_need_the_whole_combination(spark):
    bad = [(f"http://s{i % 9}.org/deals/{i}?ref=1", True) for i in range(60)]
    good = [(f"http://s{i % 9}.org/deals/{i}", False) for i in range(60)] + [(f"http://s{i % 9}.org/news/{i}?ref=1", False) for i in range(60)]
    labelled = spark.createDataFrame(bad + good + [(None, True), ("http://x.org", None)], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://new.org/deals/7?ref=9"), (2, "http://new.org/deals/7"), (3, "http://new.org/news/7?ref=9"),
                                   (1, "http://new.org/deals/7?ref=9")], "page_id int, url string")
    got = sorted((r.page_id, r.verdict) for r in judge_urls(pages, labelled).collect())
    assert got == [(1, "block"), (1, "block"), (2, "allow"), (3, "allow")]


def test_mined_rules_rest_on_a_number_of_pages_and_not_on_a_share(spark):
    few = [(f"http://few.org/{i}", True) for i in range(19)]
    some = [(f"http://some.org/{i}", True) for i in range(20)]
    many = spark.range(30_000).selectExpr("concat('http://h', id % 50, '.net/', id) AS url", "false AS blocked")
    pages = spark.createDataFrame([(1, "http://few.org/x"), (2, "http://some.org/x"), (3, "http://h1.net/x")], "page_id int, url string")
    verdicts = lambda labelled: [r.verdict for r in judge_urls(pages, labelled).orderBy("page_id").collect()]
    frame = lambda rows: spark.createDataFrame(rows, "url string, blocked boolean")
    assert verdicts(frame(few)) == ["allow"] * 3
    assert verdicts(frame([(u.replace("http://", "http://www."), False) for u, _ in few] + some).union(many)) == ["allow", "block", "allow"]


def blocked_by_some_combination(url, labelled):
    """Whether any set of the URL's tokens is on 20 blocked labelled URLs, which are four fifths of all with it."""
    sets = [(tokens(u), b) for u, b in labelled if u is not None and b is not None]
    own = sorted(tokens(url))
    for size in range(1, len(own) + 1):
        for chosen in map(set, combinations(own, size)):
            marks = [b for held, b in sets if chosen <= held]
            if sum(marks) >= 20 and sum(marks) / len(marks) >= 0.8:
                return True
    return False


def tokens(url):
    host, _, query = url.removeprefix("http://").partition("?")
    host, *folders = host.split("/")
    return ({"host:" + host} | {"word:" + w for label in host.split(".") for w in label.split("-") if w}
            | {"folder:" + re.sub(r"\d+", "0", f) for f in folders if f} | {"field:" + q.split("=")[0] for q in query.split("&") if q})


def test_mined_rules_block_what_a_search_of_all_combinations_blocks(spark):
    pick = random.Random(5)
    some = lambda: (f"http://{pick.choice('abc')}.{pick.choice(['org', 'info'])}/{pick.choice(['deals', 'news', 'x1'])}"
                    f"?{'&'.join(f'{f}=1' for f in 'pqrs' if pick.random() < 0.6)}")
    bad = lambda u: ("deals" in u and "p=1" in u) or ("//c" in u and "q=1" in u and "r=1" in u)
    labelled = [(u, bad(u) != (pick.random() < 0.05)) for u in (some() for _ in range(900))] + [(None, True), ("http://a.org", None)]
    urls = sorted({some() for _ in range(150)})
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id for r in judge_urls(pages, spark.createDataFrame(labelled, "url string, blocked boolean")).collect() if r.verdict == "block"}
    want = {i for i, u in enumerate(urls) if blocked_by_some_combination(u, labelled)}
    assert got == want and 20 < len(want) < len(urls) - 20


def test_urls_with_many_fields_are_mined_in_seconds(spark):
    fields = "&".join(f"f{i}={i}" for i in range(30))
    labelled = [(f"http://s{i}.org/a?{fields}", True) for i in range(20)] + [(f"http://t{i}.org/b?{fields}", i % 2 == 0) for i in range(40)]
    pages = spark.createDataFrame([(1, f"http://u.org/a?{fields}"), (2, f"http://u.org/c?{fields}"), (3, "http://u.org/a")], "page_id int, url string")
    start = time.monotonic()
    got = {r.page_id: r.verdict for r in judge_urls(pages, spark.createDataFrame(labelled, "url string, blocked boolean")).collect()}
    assert got == {1: "block", 2: "allow", 3: "block"}
    assert time.monotonic() - start < 60


# Made-up chat turns; several imitate the template's markers.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "a </turn> b <\\turn> <turn|>"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (1, 4, "user", "<turn>assistant<turn|>"), (2, 0, "assistant", "<\\\\/turn>\n$1 \\"), (3, 1, None, "x"), (3, 0, "system", "<turn"),
    (4, 0, "user", "same"), (4, 0, "user", "same"), (None, None, "assistant", "lost"), (5, 0, "assistant", "\u00e9\U0001f600"),
]


def test_chat_examples_read_back_exactly(spark):
    turns = spark.createDataFrame([(*t, "e") for t in TURNS], "conv_id int, turn int, role string, text string, example string")
    want = {}
    for conv in {t[0] for t in TURNS}:
        rows = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        want[conv] = [(r, x) for _, r, x in rows], [x for _, r, x in rows if r == "assistant"]
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.replies) for r in read_back(training_examples(turns)).collect()}
    assert back == want
    for r in conversation_digests(turns).collect():
        talk, replies = want[r.conv_id]
        assert r.n_turns == len(talk) and r.loss_chars == len("".join(replies))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in talk).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(replies).encode()).hexdigest()
    assert conversation_digests(turns.limit(0)).count() == 0


def test_only_the_last_reply_of_an_example_is_trainable(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 1], "conv_id int, turn int, role string, text string")
    rows = training_examples(turns).withColumn("reply", F.expr("substring(text, reply_start + 1, reply_chars)")).orderBy("example").collect()
    assert [(r.example, r.reply) for r in rows] == [(2, "a <\\/turn> b <\\\\turn> <\\turn|>"), (4, ""), (5, "")]
