"""Access log lines and visits on small rows made up for the test."""

import datetime as dt
import random

from tidewater.operators import visits as V

GOOD = '203.0.113.9 - bob [02/Mar/2026:17:36:56 +0130] "GET /a?b=1 HTTP/1.1" 200 - "" "x \\" y"'


def test_lines_are_read_or_rejected(spark):
    good = [GOOD, f" \t{GOOD.replace(' - bob', chr(9) + '-  bob')}\r", GOOD.replace("203.0.113.9", "-"), GOOD.replace("/a?b=1", "/" + "x" * 50_000)]
    bad = ["", "203.0.113.9", GOOD + " x", GOOD.replace("02/Mar", "30/Feb"), GOOD.replace("Mar", "MAR"), GOOD.replace(":36:", ":61:"),
           GOOD.replace(" - \"", ' 9223372036854775808 "'), GOOD.replace("200", "20"), GOOD.replace("GET ", "GET  "), GOOD.replace("y\"", "y\\\""),
           GOOD.replace('"" ', ""), GOOD.replace(" HTTP", "\nHTTP"), "a\nb\nc\nd\ne\nf\ng\nh\ni"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(good + bad)], "path string, line_no long, line string")
    rows = V.read_requests(lines).orderBy("line_no").collect()
    assert [r.fits for r in rows] == [True] * len(good) + [False] * len(bad)
    first = rows[0]
    assert (first.ip, first.method, first.url, first.status, first.bytes, first.referer, first.agent) == (
        "203.0.113.9", "GET", "/a?b=1", 200, None, "", 'x \\" y')
    assert first.request_time.astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 2, 16, 6, 56, tzinfo=dt.timezone.utc)
    assert rows[2].ip is None and len(rows[3].url) == 50_001


def plain_visits(requests, idle):
    found = {}
    for ip, at, path, line_no, url in sorted(requests, key=lambda r: r[:4]):
        runs = found.setdefault(ip, [])
        if runs and at - runs[-1][1] <= idle:
            runs[-1][1:] = [at, runs[-1][2] + 1, runs[-1][3], url]
        else:
            runs.append([at, at, 1, url, url])
    return sorted((ip, *run) for ip, runs in found.items() for run in runs)


def test_visits_equal_a_plain_loop(spark):
    rng, start = random.Random(2), dt.datetime(1969, 12, 31, 12, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        ip = "busy" if rng.random() < 0.8 else f"v{rng.randrange(20)}"
        minutes = rng.choice([0, 30, 60, 90, rng.randrange(100_000), rng.randrange(3000)])
        rows.append((ip, start + dt.timedelta(minutes=minutes), rng.choice("ab"), i, f"/{i}"))
    frame = spark.createDataFrame([*rows, (None, start, "a", 0, "/")], "ip string, request_time timestamp, path string, line_no long, url string")
    found = [(r.ip, r.started_at.astimezone(dt.timezone.utc), r.ended_at.astimezone(dt.timezone.utc), r.n_requests, r.entry_url, r.exit_url)
             for r in V.visits(frame).collect()]
    assert sorted(found) == plain_visits(rows, dt.timedelta(minutes=30))
