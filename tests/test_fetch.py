"""Download replay and live fetching against made-up servers (no network, no sockets)."""

from kbspark.operators.fetch import live_fetch, replay_fetch

SCRIPTS = {
    "l1": [200],
    "l3": [500, 404, 200],
    "l5": [500, 500, 500, 500, 200],
    "l6": [500, 500, 500, 500, 500, 200],
    "n204": [204, 204, 204, 204, 204],
}


def recorded_rows():
    rows = []
    for link, statuses in SCRIPTS.items():
        for i, s in enumerate(statuses, start=1):
            rows.append((link, i, s, f"<html>{link}</html>" if s == 200 else ""))
    rows.append(("l3", 2, 404, ""))  # an exact duplicate row
    return rows


def test_replay_fetch(spark):
    recorded = spark.createDataFrame(recorded_rows(), "link string, attempt int, status int, body string")
    links = spark.createDataFrame([(k,) for k in [*SCRIPTS, "silent", None, "l1"]], "link string")
    out = {r.link: r for r in replay_fetch(links, recorded).collect()}
    assert set(out) == {*SCRIPTS, "silent"}
    assert (out["l1"].attempts, out["l1"].status, out["l1"].ok) == (1, 200, True)
    assert (out["l3"].attempts, out["l3"].ok) == (3, True)
    assert (out["l5"].attempts, out["l5"].ok) == (5, True)
    assert (out["l6"].attempts, out["l6"].status, out["l6"].ok, out["l6"].html) == (5, 500, False, None)
    assert (out["n204"].attempts, out["n204"].status, out["n204"].ok) == (5, 204, False)
    assert (out["silent"].attempts, out["silent"].status, out["silent"].ok) == (5, None, False)


class ScriptedTransport:
    """Answers each link from its script, one status per call; made up for the test."""

    def __init__(self):
        self.calls = {}

    def __call__(self, link):
        n = self.calls.get(link, 0)
        self.calls[link] = n + 1
        script = SCRIPTS.get(link)
        if script is None:
            raise ConnectionError("no answer")
        status = script[min(n, len(script) - 1)]
        return status, f"<html>{link}</html>" if status == 200 else ""


def test_live_fetch_matches_replay(spark):
    links = spark.createDataFrame([(k,) for k in [*SCRIPTS, "silent"]], "link string")
    live = {r.link: (r.attempts, r.status, r.ok, r.html) for r in live_fetch(links, ScriptedTransport, concurrency=2).collect()}
    recorded = spark.createDataFrame(recorded_rows(), "link string, attempt int, status int, body string")
    replay = {r.link: (r.attempts, r.status, r.ok, r.html) for r in replay_fetch(links, recorded).collect()}
    assert live == replay


def test_fetch_pages_matches_python_replay_on_tables(spark, data_root):
    from kbspark import reports

    for scale in ["sf0.01", "sf0.1", "odd"]:
        root = str(data_root / scale)
        links = {r.link for r in reports.extract_catalog(spark, root).collect() if r.link is not None}
        answers = {}
        for r in spark.read.parquet(f"{root}/fetch_attempts.parquet").collect():
            answers[(r.link, r.attempt)] = (r.status, r.body)
        want = {}
        for link in links:
            attempts, status, ok, body = 5, None, False, None
            for i in range(1, 6):
                if (link, i) in answers:
                    status, text = answers[(link, i)]
                    if status == 200:
                        attempts, ok, body = i, True, text
                        break
            want[link] = (attempts, status, ok, body)
        got = {r.link: (r.attempts, r.status, r.ok, r.html) for r in reports.fetch_pages(spark, root).collect()}
        assert got == want, scale
