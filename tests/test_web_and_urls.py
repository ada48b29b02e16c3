"""HTML extraction on a made-up broken page, and URL policy decisions."""

from __future__ import annotations

import pytest
from quarry.operators.http import filter_allowlist, host_is_blocked, resolve_urls

# A made-up page: unclosed tags, a script holding "</p>", entities, repeats.
PAGE = """<!DOCTYPE html><html><head><title>  Hello &amp; bye </title>
<meta charset="utf-8"><meta name="a" content="1" name="b"><meta class="x"></head>
<body><nav><a href="/x">One</a> <a href="">none</a><a href="/y">Two</a></nav>
<article><h1> Big <b>news</h1><p>first<p>second</article>
<script>var s = "</p>";</script><style>p{}</style><!-- hidden -->
<div class="ad top">buy</div><a href="/x"> Again </a></body></html>"""


@pytest.mark.parametrize(
    "host,blocked",
    [("localhost", True), ("LOCALHOST", True), ("10.1.2.3", True), ("172.31.0.1", True), ("172.32.0.1", False),
     ("100.64.0.1", True), ("169.254.1.1", True), ("0.0.0.0", True), ("8.8.8.8", False), ("::1", True),
     ("fe80::1", True), ("fd00::1", True), ("2001:4860::1", False), ("224.0.0.1", True), ("example.com", False),
     ("127.1", False), ("::ffff:10.0.0.1", True)],
)
def test_private_hosts(host, blocked):
    assert host_is_blocked(host) is blocked


def test_resolve_and_allowlist(spark):
    rows = [(1, "/v2/a", "https://api.x.test/base/"), (2, "relative", None), (3, "ftp://h/x", None),
            (4, "HTTPS://Feeds.Vantorra.Example:8443/v1", None), (5, "https://a.quillmere.test/p", None),
            (6, "https://quillmere.test/p", None), (7, "../up?q=1", "http://h.test/a/b/c")]
    m = spark.createDataFrame(rows, "request_id long, url string, base_url string")
    r = {x.request_id: (x.resolved, x.error) for x in resolve_urls(m).collect()}
    assert r[1] == ("https://api.x.test/v2/a", None)
    assert r[2] == (None, "ConfigurationError") and r[3] == (None, "ConfigurationError")
    assert r[7] == ("http://h.test/a/up?q=1", None)
    allowed = {x.request_id: (x.host, x.allowed) for x in
               filter_allowlist(resolve_urls(m), ["*.quillmere.test", "feeds.vantorra.example"], ["/v2/"]).collect()}
    assert allowed[4] == ("feeds.vantorra.example", True)
    assert allowed[5][1] and not allowed[6][1] and allowed[1][1]
