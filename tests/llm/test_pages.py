"""Operators on crawled pages, with small pages made up for the tests."""

import base64
import hashlib
import random
import re

from herbarium.llm.url_rules import judge_urls
from herbarium.llm.web_archive import find_captures, read_page_archive, write_page_archive


def test_url_rules_match_every_rule_tried_in_turn(spark):
    rng = random.Random(8)
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("net", "/x/y", "block"), ("b.net", "/", "allow"), ("a.com", "/x/y", "allow")]
    hosts = ["a.com", "www.a.com", "WWW.A.com", "xa.com", "b.net", "c.b.net", "net", "com", "", "é.com", "."]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x/y/z', '?x=/x/', '#/x/', '/x://y'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, row int")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert found[i] == (host, path, *best[1:]), url
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none, "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), none).count() == 0


def test_page_archive_round_trip(spark):
    pages = [(1, "http://a.com/x", "<p>é</p>"), (2, "http://b.com/", "<p>é</p>"), (3, None, None), (4, "http://a.com/\r\ny%", ""), (5, "http://a.com/x", "one\r\n\r\ntwo"), (None, "x", "<p>é</p>")]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, key string")
    archive = write_page_archive(frame)
    found = {r.page_id: r for r in read_page_archive(archive).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        row, data = found[page_id], (html or "").encode()
        assert (row.url, row.payload_bytes) == (url, len(data))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        later = max(p[0] or 0 for p in pages if (p[2] or "") == (html or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if later == page_id else ("revisit", later))
        assert row.payload == (data.decode() if later == page_id else None)
    assert sorted(r.page_id for r in find_captures(archive, ["http://a.com/x", "http://none.org/"]).collect()) == [1, 5]
    assert find_captures(archive, []).count() == 0
    assert read_page_archive(write_page_archive(frame.limit(0))).count() == 0
    whole = read_page_archive(write_page_archive(frame, least_payload=9))
    assert {r.page_id for r in whole.collect() if r.record_type == "revisit"} == {1, None}
