"""URL rules, source mixing, toxicity and archive conversion on small made-up rows."""

import random

import pytest

from tripstack.llm.arc_convert import convert_archives, parse_arc, read_archives
from tripstack.llm.mixing import mix_sources
from tripstack.llm.toxicity import score_toxicity, train
from tripstack.llm.url_filter import judge_urls


def test_url_rules(spark, scratch):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "com", ""), (None, "net", "/")]
    pages = {
        "http://A.org/xy?q": ("a.org", "/xy", "a.org/x", "block"),
        "https://b.a.ORG/y#/x": ("b.a.org", "/y", "org/", "allow"),
        "http://ba.org": ("ba.org", "", None, "allow"),
        "ftp://com?x": ("com", "", "com", "block"),
        "http://com.net/": ("com.net", "/", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*pages, *pages])], "page_id long, url string, rule string")
    found = judge_urls(df, spark.createDataFrame(rules, "verdict string, host string, path string"), scratch).collect()
    assert len(found) == 2 * len(pages)
    assert all((r.host, r.path, r.rule, r.verdict) == pages[r.url] for r in found)


def test_mix(spark, scratch):
    rng = random.Random(0)
    # The first source is too small for its weight, so it is taken twice and the others share the rest.
    rows = [(i, "w " * rng.randint(0, 9), "abbbbbcccccccccc"[i % 16], "x") for i in range(4000)]
    rows += [(None, "w", None, "x"), (5, None, "b", "x"), (5, None, "b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    found = mix_sources(df, scratch, weights=[3.0, 1.0, 2.0], share=1.5).collect()
    again = mix_sources(df.repartition(3), f"{scratch}/again", weights=[3.0, 1.0, 2.0], share=1.5).collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, again))
    total = sum(r.size for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert targets["a"][0] == 2 * targets["a"][1]
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size and abs(sum(r.taken for r in found if r.source == source) - target) <= 9
    assert all(r.taken <= 2 * r.size for r in found)
    assert mix_sources(df.limit(0), f"{scratch}/none", weights=[1.0], share=1.5).count() == 0


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(0)
    syllables = ["ba", "ko", "ri", "tu", "sen", "dol", "mi", "far", "pel", "gus"]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 200))]
        for _ in range(4 * toxic):  # insults invented for the test
            words.insert(rng.randrange(len(words)), rng.choice(["zwackel", "vhorblin", "xyddery"]))
        return " ".join(words)

    model = train([text(1) for _ in range(300)], [text(0) for _ in range(600)])
    rows = [(i, text(i % 2), 0.5) for i in range(200)] + [(1000, None, 0.5), (1002, "", None)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity double"), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 2 == 1) for r in scored)
    assert right >= 0.95 * len(rows) and len(scored) == len(rows)
    unlearned = train([], [])
    assert all(r.toxicity < 0.5 for r in score_toxicity(spark.createDataFrame(rows[:5], "doc_id long, text string, x double"), unlearned).collect())


def made_up_arc(version, records):
    fields = " 200 - - 0 made.arc" if version == 2 else ""
    about = f"{version} 0 test\nfields\n\n".encode()
    out = f"filedesc://made.arc 0.0.0.0 20240102030405 text/plain{fields} {len(about)}\n".encode() + about
    for number, body in records:
        block = f"HTTP/1.1 200 OK\r\nx-number: {number}\r\n\r\n".encode() + body
        out += f"\nhttp://h/{number} 192.0.2.1 20240102030405 text/html{fields} {len(block)}\n".encode() + block
    return out


def test_archives(spark, scratch):
    long_, short = b"long \r\n\r\n text " * 20, b"short"
    one, two = made_up_arc(1, [(4, long_), (3, short), (9, b"")]), made_up_arc(2, [(2, long_), (8, short), (7, long_)])
    df = spark.createDataFrame([(bytearray(one),), (bytearray(two),), (None,)], "content binary")
    found = {r.id: r for r in read_archives(convert_archives(df, scratch, "X-Number"), scratch, "X-Number").collect()}
    assert {i: r.record_type for i, r in found.items()} == {
        2: "response", 3: "response", 8: "response", 9: "response", 4: "revisit", 7: "revisit",
    }
    assert found[4].refers_to == found[7].refers_to == found[2].record_id
    assert found[4].payload_bytes == len(long_) and found[4].payload_digest == found[2].payload_digest
    for broken in (one[:-1], one[:5], b"text 5\nhello", one.replace(b" 192.0.2.1", b"")):
        with pytest.raises(ValueError):
            list(parse_arc(broken))
