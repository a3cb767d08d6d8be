"""Url verdicts against a plain statement of the rules."""

import re

from studyhub.llm.urls import HOST_RULES, judge_urls, page_verdicts, standing_rules


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    best = None
    for action, rule in HOST_RULES:
        name, tail = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + tail):
            best = max(best or (0, "", ""), (len(rule), rule, action))
    if best:
        return host, path, best[1], best[2]
    fits = [(-place, action) for rule, action, place, expression, _ in standing_rules() if not rule and re.search(expression, host + path, re.ASCII)]
    return host, path, None, min(fits, default=(0, "allow"))[1]


URLS = [
    None, "", "no scheme", "://", "http://", "http://NET", "http://net/", "http://a.NET/x", "http://anet/x", "http://example.net/en/",
    "http://example.net/en", "http://example.net/EN/", "http://www.example.net/en/a?b", "http://badexample.net/en/a", "http://example.com/de/1",
    "http://x.org/fr/", "http://org/fr/", "http://x.org/frei", "http://x.org?u=http://net/", "http://É.com/de/#x", "http://example.com/de?x/",
    "http://my-casino.example.com/a", "http://example.com/casinos/", "http://example.com/porn", "http://a.net:80/x", "a://b://c.net/d", "http://x.net//en/",
]


def test_each_url_gets_the_longest_fitting_rule(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(1, URLS[6], "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = standing_rules()
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert got == sorted([(i, *plain_verdict(u)) for i, u, _ in rows], key=str)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_unwanted_sites_are_blocked_in_any_case_and_others_are_not(spark):
    block = [
        "http://free-bets.example.com/1", "http://example.com/Casino/", "http://example.com/a/PORN/x", "http://poker.example.com", "http://best-slots.example.com/",
        "http://example.com/online-gambling", "http://example.com/escorts", "http://example.com/Buy-Cialis", "http://example.com/keygen.html", "http://x.example.com/casinos?a",
        "http://bestbetting365.com/", "http://onlinecasino24.com/a", "http://ads-track.example.com/1", "http://casino-win.example.com/wiki/Chess",
        "http://example.com/wiki/buy-viagra-online", "http://example.com/casino-bonus/7", "http://adult-videos.example.org/",
    ]
    allow = [
        "http://example.com/a-safe-bet", "http://example.com/time-slots/bets", "http://essex.example.com/", "http://example.com/DE/1", "http://example.com/alphabet",
        "http://example.com/sex-education", "http://example.com/?q=casino", "http://example.com/spammy",
        "http://example.com/wiki/Spam_(food)", "http://example.com/wiki/Tramadol", "http://example.com/ford/escort/1998", "http://example.com/drugs/valium",
        "http://example.com/wiki/Casino", "http://example.com/news/fire-near-casino", "http://specialist.example.com/", "http://pornic.example.org/",
        "http://example.com/docs/ssh-keygen", "http://gambling-help.example.org/", "http://adult-education.example.org/", "http://abc/", "http://x/",
    ]
    pages = spark.createDataFrame([(u, u) for u in block + allow], "page_id string, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, standing_rules()).collect()}
    assert got == dict.fromkeys(block, "block") | dict.fromkeys(allow, "allow")


def test_all_pages_of_a_corpus(spark, corpus_dir):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet").collect()
    got = sorted(map(tuple, page_verdicts(spark, corpus_dir).collect()), key=str)
    assert got == sorted([(p.page_id, *plain_verdict(p.url)) for p in pages], key=str)
