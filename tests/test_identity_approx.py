"""Identity components against a brute-force union-find, and approximate summaries against exact ones."""

import math

from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.operators import approx, identity
from eventlens.operators.rollups import session_day_rollup
from eventlens.schema import EVENT_SCHEMA


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in pairs:
        parent[find(("c", c))] = find(("u", u))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cookies = sorted(m[1] for m in members if m[0] == "c")
        uids = sorted(m[1] for m in members if m[0] == "u")
        for c in cookies:
            out[c] = (uids[0], len(cookies), len(uids))
    return out


def test_identity_long_chain_and_shared_workstation(spark):
    # Made-up identities: a chain c0-u0-c1-u1-...; a shared cookie with three ids; a lone pair.
    pairs = [(f"c{i}", f"u{i}") for i in range(12)] + [(f"c{i+1}", f"u{i}") for i in range(11)]
    pairs += [("shared", "hcp-b"), ("shared", "hcp-a"), ("shared", "hcp-c"), ("solo", "hcp-z")]
    rows = [("20201101", "page_view", 1, c, u, None, "WEB", None, None, [], "20201101") for c, u in pairs]
    rows.append(("20201101", "page_view", 1, "anon", None, None, "WEB", None, None, [], "20201101"))
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r["user_pseudo_id"]: (r["person_key"], r["cookies"], r["user_ids"]) for r in identity.identity_stitching(ev).collect()}
    assert got == _brute_components(pairs)


def test_identity_matches_brute_force_on_tables(spark, sf01):
    ev = jobs.events(spark, sf01)
    pairs = {(r[0], r[1]) for r in ev.where("user_pseudo_id is not null and user_id is not null").select("user_pseudo_id", "user_id").collect()}
    got = {r["user_pseudo_id"]: (r["person_key"], r["cookies"], r["user_ids"]) for r in jobs.identity_stitching(spark, sf01).collect()}
    assert got == _brute_components(pairs)


def test_approx_daily_users_within_bound(spark, sf01):
    ev = jobs.events(spark, sf01)
    exact = {
        r["date"]: r["n"]
        for r in ev.where("shard between '20201101' and '20210131' and user_pseudo_id is not null")
        .groupBy(F.to_date("event_date", "yyyyMMdd").alias("date"))
        .agg(F.count_distinct("user_pseudo_id").alias("n"))
        .collect()
    }
    got = {r["date"]: r["users_estimate"] for r in approx.approx_daily_users(ev).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        if n < 20:
            assert got[d] == n
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_percentiles_rank_bound(spark, sf01):
    ev = jobs.events(spark, sf01)
    groups = session_day_rollup(ev).where(F.col("session_eng_ms").isNotNull())
    by_date = {}
    for r in groups.select("date", "session_eng_ms").collect():
        by_date.setdefault(r[0], []).append(r[1])
    for r in approx.approx_engagement_percentiles(ev).collect():
        values = sorted(by_date[r["date"]])
        n = len(values)
        assert r["groups"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_pages_support(spark, sf01):
    ev = jobs.events(spark, sf01)
    from eventlens.operators.common import with_page_path

    pv = with_page_path(ev.where("shard between '20201101' and '20210131' and event_name = 'page_view'")).where(
        "page_path is not null"
    )
    counts = {r[0]: r[1] for r in pv.groupBy("page_path").count().collect()}
    n = sum(counts.values())
    got = {r["page_path"]: r["est_views"] for r in approx.approx_top_pages(ev).collect()}
    for page, c in counts.items():
        if c >= 0.01 * n:
            assert page in got
        if c < (0.01 - 0.002) * n:
            assert page not in got
    for page, est in got.items():
        assert abs(est - counts[page]) <= 0.002 * n


def test_identity_long_chain_converges_in_few_rounds(spark):
    # Made-up chain of 300 user ids joined through cookies, written in reverse id order.
    n = 300
    pairs = [(f"c{i:04d}", f"u{i:04d}") for i in range(n)] + [(f"c{i + 1:04d}", f"u{i:04d}") for i in range(n - 1)]
    rows = [("20201101", "page_view", 1, c, u, None, "WEB", None, None, [], "20201101") for c, u in reversed(pairs)]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    out = identity.identity_stitching(ev, max_rounds=14).collect()
    assert {r["person_key"] for r in out} == {"u0000"}
    assert {(r["cookies"], r["user_ids"]) for r in out} == {(n, n)}
