"""Approximate aggregates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventpulse.operators import approx
from eventpulse.operators.clean import clean_events
from eventpulse.plans import audits, audits_sql, jobs, jobs_sql
from eventpulse.rules import BACKFILL
from eventpulse.sources import tables


def _within(est, exact):
    if exact < 100:
        return abs(est - exact) <= 2
    return abs(est - exact) <= 0.2 * exact


def test_monthly_summary_approx_bounds(spark, sf01, duck01):
    exact = {tuple(r[:4]): (r[4], r[5]) for r in duck01.execute(jobs_sql.BACKFILL_MONTHLY_SUMMARY_SQL).fetchall()}
    got = {tuple(r[:4]): (r[4], r[5]) for r in jobs.monthly_summary_approx(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for k, (est, s) in got.items():
        n, s_exact = exact[k]
        assert _within(est, n), (k, est, n)
        assert math.isclose(s, s_exact, rel_tol=1e-9, abs_tol=1e-9)
        close += abs(est - n) <= 0.1 * n
    assert close >= 0.95 * len(got)


def test_approx_distinct_by_state_year(spark, sf01, duck01):
    sql = f"""SELECT action_state, year, count(DISTINCT GLOBALEVENTID)
              FROM ({jobs_sql.backfill_rows()}) GROUP BY ALL"""
    exact = {tuple(r[:2]): r[2] for r in duck01.execute(sql).fetchall()}
    got = {tuple(r[:2]): r[2] for r in audits.approx_distinct_events_by_state_year(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, est in got.items():
        assert _within(est, exact[k]), (k, est, exact[k])


def test_score_quantiles_rank_bounds(spark, sf01, duck01):
    scores_sql = f"""
      SELECT actor_type, list(s ORDER BY s) FROM (
        SELECT Actor1Type1Code AS actor_type, score AS s FROM ({jobs_sql._parsed('archive_events')})
        WHERE ActionGeo_CountryCode = 'US' AND Actor1Code <> 'null'
          AND Actor1Type1Code IN {jobs_sql._ROLES} AND score > -20 AND st <> ''
        UNION ALL
        SELECT Actor1Type1Code, score FROM ({jobs_sql._parsed('update_events')})
        WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
          AND Actor1Type1Code IN {jobs_sql._ROLES} AND score > -20
          AND regexp_full_match(st, '[a-zA-Z]+') AND yr IS NOT NULL AND my IS NOT NULL)
      GROUP BY 1"""
    sorted_scores = dict(duck01.execute(scores_sql).fetchall())
    counts = dict(duck01.execute(audits_sql.APPROX_SCORE_EXACT_COUNTS_SQL).fetchall())
    for r in audits.approx_score_quantiles_by_role(spark, sf01).collect():
        vals = sorted_scores[r["actor_type"]]
        n = len(vals)
        assert r["n"] == n == counts[r["actor_type"]]
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quantile must be a value present in the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_domains_thresholds(spark, sf01, duck01):
    rows = duck01.execute(audits_sql.SOURCE_DOMAIN_COUNTS_SQL).fetchall()
    per_year = {}
    for y, d, n, _ in rows:
        per_year.setdefault(y, {})[d] = n
    got = {(r[0], r[1]): r[2] for r in audits.approx_top_source_domains(spark, sf01).collect()}
    for y, doms in per_year.items():
        total = sum(doms.values())
        for d, n in doms.items():
            if n > 0.01 * total:
                assert (y, d) in got
            if n < 0.008 * total:
                assert (y, d) not in got
            if (y, d) in got:
                assert abs(got[(y, d)] - n) <= 0.001 * total


def test_stored_sketches_unite_without_counting_ids_twice(spark, sf01):
    events = clean_events(tables.archive_events(spark, sf01), BACKFILL)
    keys = ["action_state", "year"]
    halves = [events.where(F.col("month_year") % 2 == 0), events, events.limit(500)]  # they share most ids
    parts = approx.event_sketches(halves[0], keys)
    for half in halves[1:]:
        parts = parts.unionByName(approx.event_sketches(half, keys))
    whole = approx.event_sketches(events, keys)
    assert whole.agg(F.max(F.octet_length("events"))).first()[0] < 5000
    small = whole.where(F.hll_sketch_estimate("events") < 20)
    assert small.agg(F.max(F.octet_length("events"))).first()[0] < 200
    got = {tuple(r[:2]): r["events_count"] for r in approx.estimated(approx.united(parts, keys)).collect()}
    want = {tuple(r[:2]): r["events_count"] for r in approx.estimated(whole).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.03 * want[k] + 1 for k in want)
