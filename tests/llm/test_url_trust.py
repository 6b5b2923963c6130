"""Trust and distrust of hosts that are many links away. All hosts and pages are made up."""

from __future__ import annotations

from unifeed.llm import urls


def test_distrust_reaches_far_hosts(spark):
    depth, link = 12, lambda i: f"<a href='http://s{i}.net/'>x</a>"
    rows = [(0, "http://s0.net/", "")]
    for i in range(1, depth + 1):  # nine more hosts link to each, so a tenth of the distrust goes on
        rows.append((i, f"http://s{i}.net/", link(i - 1)))
        rows += [(100 * i + j, f"http://s{i}x{j}.net/", link(i - 1)) for j in range(9)]
    rows.append((99, "http://alone.net/", ""))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.filter_urls(table, (("block", "s0.net", "/"),)).collect()}
    assert got == {r[0]: "allow" if r[0] == 99 else "block" for r in rows}
