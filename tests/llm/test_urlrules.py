"""URL rules against testing every rule on every URL."""

from __future__ import annotations

import random

from gradebook.llm.urlrules import Rule, judge_urls

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"),
         *(Rule(f"site{i}.io", f"/{'x' * i}", "block") for i in range(20))]


def expected(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_equals_testing_every_rule(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "://", "http://net", "http://net/", "http://NET/a?b/c", "http://a.net?x=/", "ftp://x/y.example.net/en/",
            "http://planet/", "http://example.net/en", "http://É.example.net/en/ü", "http://a.org/fr/#x", "http://a/b://c.net/",
            "http://example.com/de/" + "long" * 5000, "http://a\nb.net/\nc"]
    hosts = ["net", "example.net", "example.com", "org", "a.org", *(f"site{i}.io" for i in range(20))]
    urls += [f"https://{rng.choice(['', 'www.', 'x'])}{rng.choice(hosts)}/{rng.choice(['', 'en/', 'de/', 'fr/', 'x' * rng.randrange(25)])}" for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), RULES).count() == 0
