"""Url verdicts against all rules tried on every url."""

import random

from comptoir.llm import url_filter

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr", "allow"), ("shop.*/cart*id", "block"),
         ("a.com", "block"), ("*/ads/", "block"), ("free-bets.example.com/", "allow"), ("free-bets.example.com/", "block"), ("*x/", "allow")]


def fits(rule, host, path):
    """By splitting at ``*`` and taking the first place for each part; the host must fit up to its end."""
    def starts(text, parts, whole):
        if not text.startswith(parts[0]):
            return False
        at = len(parts[0])
        for k, part in enumerate(parts[1:], 1):
            at = len(text) - len(part) if whole and k == len(parts) - 1 and text.endswith(part) and len(text) - len(part) >= at else text.find(part, at)
            if at < 0:
                return False
            at += len(part)
        return not whole or at == len(text)
    wanted, slash, begin = rule.partition("/")
    ends = [host] + [host[k + 1:] for k, c in enumerate(host) if c == "."]
    return any(starts(e, wanted.split("*"), True) for e in ends) and (not slash or starts(path, ("/" + begin).split("*"), False))


def test_verdicts(spark):
    draw = random.Random(3)
    hosts = ["a.net", "net", "internet", "WWW.Example.NET", "example.net", "x.example.com", "a.com", "aa.com", "b.a.com", "o.org", "shop.de", "shop.x.fr", "free-bets.example.com", "x", ""]
    paths = ["", "/", "/en/", "/en", "/de/1", "/fr", "/french/", "/fr/\n2", "/cart/7?id", "/cart/7id", "/a/ads/", "/ads/1", "?/en/", "#/", "/DE/"]
    urls = [draw.choice(["http://", "https://", "://", "a://"]) + h + p for h in hosts for p in paths] + [None, "", "example.net/en/", "http://a.net/?u=http://b/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as place")
    for r in url_filter.judged_urls(df, RULES, ["page_id", "host"]).collect():
        rest = (urls[r.record.page_id] or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        assert (r.host, r.path) == (host, path)
        found = max(((len(text), verdict == "block", text, verdict) for text, verdict in RULES if fits(text, host, path)), default=None)
        assert (r.rule, r.verdict) == (found[2:] if found else (None, "allow")), (host, path)


def test_rules_lie_under_their_rarest_token():
    assert url_filter.Rule("example.net/en/x", "allow").tokens == {"example", "net", "en"}
    assert url_filter.Rule("*x/", "allow").tokens == set()


def test_no_urls_or_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judged_urls(none, RULES, ["page_id"]).count() == 0
    one = spark.createDataFrame([(1, "http://a/")], "page_id long, url string")
    assert url_filter.judged_urls(one, [], ["page_id"]).first().verdict == "allow"
