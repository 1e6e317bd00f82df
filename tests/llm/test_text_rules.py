import random
import re

import regex
from pyspark.sql import functions as F

from cohortlab.llm.line_dedup import CUT, remove_repeated_lines
from cohortlab.llm.url_rules import judge_urls


def judge(url, rules):
    """The longest fitting rule, tried one by one."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_equal_trying_every_rule(spark):
    draw = random.Random(1)
    hosts = ["net", "example.net", "a.example.net", "b.org", "org", "x.b.org", "Example.NET", "notexample.net", "", "net."]
    paths = ["", "/", "/en", "/en/", "/en/a", "/en/a/b", "/fr/", "/é/", "/en/\U0010ffff", "/?en/", "#/en/"]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts[:6] for p in ["/", "/en", "/en/", "/en/a/", ""] if draw.random() < 0.6]
    urls = [None, "", "no scheme/en/", "https://", "http://a://b"] + [f"http://{h}{p}" for h in hosts for p in paths]
    rows = [(i, u, "extra", "extra") for i, u in enumerate(urls + urls[:20])] + [(None, urls[7], None, None), (None, urls[7], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = judge_urls(pages, spark.createDataFrame([*rules, rules[0], (None, "/", "block")], "host string, path string, verdict string"))
    want = [(i, *judge(u, rules)) for i, u, _, _ in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, no_rules).where("verdict = 'allow' and rule is null").count() == len(rows)
    assert judge_urls(pages.limit(0), no_rules).count() == 0


def without_repeats(texts, min_bytes):
    """Runs of later three-line windows removed, one text after another."""
    seen, out = set(), []
    for text in texts:
        lines = [x.encode("latin-1").decode() for x in regex.split("(?V1)" + CUT.replace(r"\z", r"\Z"), text.encode().decode("latin-1")) if x]
        keys = [line.strip(" \t\r\n").lower() for line in lines]
        runs = []
        for i in range(len(lines) - 2):
            if tuple(keys[i : i + 3]) in seen:
                if runs and i < runs[-1][1]:
                    runs[-1][1] = i + 3
                else:
                    runs.append([i, i + 3])
            seen.add(tuple(keys[i : i + 3]))
        covered = {i for a, b in runs if len("".join(lines[a:b]).encode()) >= min_bytes for i in range(a, b)}
        out.append(("".join(x for i, x in enumerate(lines) if i not in covered), len(covered)))
    return out


def test_line_dedup_equals_one_text_after_another(spark):
    draw = random.Random(2)
    lines = [" ".join(draw.choice(["der", "Haus", "été", "one", "two"]) for _ in range(draw.randrange(1, 20))) for _ in range(40)]
    texts = ["", "one line", "\n\n\n"] + [
        "".join(draw.choice(lines) + draw.choice([". ", "\n", "! "]) for _ in range(draw.randrange(1, 30))) for _ in range(150)
    ]
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (9999, None, None, None)], "doc_id long, text string, lines string, position long")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(docs, 40).collect()}
    assert got.pop(9999) == (None, 0)
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 40)
    assert sum(n for _, n in got.values()) > 50


def test_line_dedup_keeps_rows_without_or_with_shared_ids(spark):
    passage = "A first line of the passage. A second line of the passage. A third line of the passage. "
    rows = [(1, passage), (1, passage), (1, "other " + passage), (None, passage), (None, "x. " + passage), (2, passage + "End.")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text for r in got)) == sorted([passage, passage, "other " + passage, "", "x. ", "End."])
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).agg(F.count("*")).first()[0] == 0


def left_of(spark, first, second):
    """What stays of the second text after the first."""
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    return next(r.text for r in remove_repeated_lines(docs).collect() if r.doc_id == 2)


def test_line_dedup_removes_long_lists_of_short_lines(spark):
    """A made-up menu: each three lines are under the least length, the whole is not."""
    menu = "".join(f"item {k}\n" for k in range(60))
    assert left_of(spark, f"Start here.\n{menu}", f"Another page.\n{menu}The end.") == "Another page.\nThe end."
    assert left_of(spark, "yes\nno\nyes\nmore", "Well\nyes\nno\nyes\nless") == "Well\nyes\nno\nyes\nless"


def test_line_dedup_finds_unmarked_passages_at_any_offset(spark):
    """Made-up words without sentence marks, with and without spaces between them."""
    draw = random.Random(3)
    letters = {" ": "etaoinshrdlu", " \u200b": "अआकखगघचजतदनपमयरलवसह", "": [chr(c) for c in range(0x4E00, 0x9000, 7)]}
    for gap, script in letters.items():
        new = lambda n: gap.join("".join(draw.choice(script) for _ in range(draw.randrange(2, 9))) for _ in range(n)) + gap
        rows, passages = [], [new(55) for _ in range(60)]
        for k, passage in enumerate(passages):
            rows += [(2 * k, new(draw.randrange(5, 40)) + passage + new(20)), (2 * k + 1, new(draw.randrange(5, 40)) + passage + new(20))]
        got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sum(r.n_lines_removed > 0 for r in got if r.doc_id % 2) >= 57
        assert not any(r.n_lines_removed for r in got if r.doc_id % 2 == 0)
