"""Runs that start by fetching, with a transport that answers from memory."""

from __future__ import annotations

import tempfile

from chartlake.plans import crawl
from chartlake.sinks.snapshots import read_snapshot
from chartlake.sources import http
from chartlake.sources.http import HttpTransport

CHARTS = ("<table class='chartlist'><tr><td class='nam'>Name</td></tr>" + "".join(
    f"<tr>{''.join(f'<td class={c}>{n}{c}</td>' for c in ('nam', 'sta', 'max', 'ent', 'reg', 'typ', 'des'))}</tr>"
    for n in (1, 2)) + "<tr><td class='nam'>lacks cells</td></tr></table>")


def manifests(spark, *, charts="http://x.test/charts"):
    albums = [("http://x.test/1972", 1972), ("http://x.test/1971", 1971), ("http://gone.test", 1970), ("http://x.test/1971", 1973)]
    return (crawl.album_manifest(spark.createDataFrame(albums, "url string, list_year int")),
            crawl.catalogue_manifest(spark.createDataFrame([(charts,), (charts,)], "url string")))


def test_only_http_addresses_are_requested():
    for url in ("file:///etc/hostname", "nonsense", ""):
        status, body, error = HttpTransport(timeout=1)(url)
        assert status == 0 and body is None and error


def test_trusted_certificates_are_read_once_for_many_requests(monkeypatch):
    read = []
    monkeypatch.setattr(http.ssl, "create_default_context", lambda: read.append(1))
    monkeypatch.setattr(http.urllib.request, "urlopen", lambda *_, **__: 1 / 0)
    http._tls.cache_clear()
    transport = http.HttpTransport()
    assert [transport("https://a.invalid/")[0] for _ in range(3)] == [0, 0, 0]
    http._tls.cache_clear()
    assert len(read) == 1
