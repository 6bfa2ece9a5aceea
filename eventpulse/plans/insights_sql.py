"""What the jobs of :mod:`eventpulse.plans.insights` return, stated as plain SQL for DuckDB."""

from __future__ import annotations

from eventpulse.plans.jobs_sql import STATE_IMPACT_REPORT_SQL, backfill_rows, update_rows
from eventpulse.schemas import ARCHIVE_FIELDS

_FIELDS = ", ".join(ARCHIVE_FIELDS)


def _counted(columns: str, period: str) -> str:
    return f"""
  SELECT *, true AS from_archive FROM ({backfill_rows(carry=columns)}) WHERE {period} IS NOT NULL
  UNION ALL SELECT *, false FROM ({update_rows(carry=columns)})"""


CONSOLIDATE_EVENT_HISTORY_SQL = f"""
SELECT {_FIELDS} FROM (SELECT {_FIELDS} FROM archive_events UNION ALL SELECT {_FIELDS} FROM update_events)
QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY
  CASE WHEN length(DATEADDED) < 14 THEN rpad(DATEADDED, 14, '0') ELSE DATEADDED END DESC NULLS LAST,
  {', '.join(f'{c} DESC NULLS LAST' for c in ARCHIVE_FIELDS)}) = 1"""

TOP_STORIES_BY_STATE_SQL = f"""
WITH e AS (
  SELECT action_state, month_year, SOURCEURL AS sourceurl, GLOBALEVENTID,
         max(CASE WHEN regexp_full_match(trim(NumMentions), '[0-9]+')
             THEN coalesce(TRY_CAST(trim(NumMentions) AS BIGINT), 0) ELSE 0 END) AS mentions
  FROM ({_counted(', SOURCEURL, NumMentions', 'month_year')}) WHERE SOURCEURL <> '' GROUP BY ALL)
SELECT action_state, month_year, rank() OVER (PARTITION BY action_state, month_year ORDER BY mentions DESC) AS rank,
       sourceurl, mentions, events
FROM (SELECT action_state, month_year, sourceurl, CAST(sum(mentions) AS BIGINT) AS mentions,
             count(GLOBALEVENTID) AS events FROM e GROUP BY ALL)
QUALIFY rank <= 10"""

SUPPORTERS_AND_CHALLENGERS_SQL = f"""
WITH n AS (
  SELECT action_state, year, upper(trim(Actor1Name)) AS actor_name, count(*) AS event_rows,
         sum(CAST(score AS DECIMAL(18, 6))) AS effect
  FROM ({_counted(', Actor1Name, score', 'year')}) WHERE trim(Actor1Name) <> '' GROUP BY ALL)
SELECT action_state, year, side,
       rank() OVER (PARTITION BY action_state, year, side ORDER BY abs(effect) DESC) AS rank,
       actor_name, event_rows, CAST(effect AS DOUBLE) AS effect
FROM (SELECT *, CASE WHEN effect > 0 THEN 'supports' ELSE 'challenges' END AS side FROM n WHERE effect <> 0)
QUALIFY rank <= 10"""

EXPLAIN_SCORE_CHANGES_SQL = f"""
WITH e AS (SELECT *, EventRootCode AS code FROM ({_counted(', EventRootCode', 'month_year')})),
m AS (
  SELECT action_state, actor_type, month_year,
         count(DISTINCT CASE WHEN from_archive THEN GLOBALEVENTID END) + count(*) FILTER (NOT from_archive) AS total
  FROM e GROUP BY ALL),
p AS (SELECT *, lag(month_year) OVER (PARTITION BY action_state, actor_type ORDER BY month_year) AS prev_month FROM m),
c AS (
  SELECT action_state, actor_type, month_year, code, 100 * CAST(sum(norm) AS DOUBLE) / any_value(total) AS points
  FROM e JOIN m USING (action_state, actor_type, month_year) GROUP BY ALL),
k AS (
  SELECT p.action_state, p.actor_type, p.month_year, p.prev_month, c.code
  FROM p JOIN c ON c.action_state = p.action_state AND c.actor_type = p.actor_type
              AND c.month_year IN (p.month_year, p.prev_month)
  WHERE p.prev_month IS NOT NULL GROUP BY ALL)
SELECT k.action_state, k.actor_type, k.month_year, k.prev_month, k.code AS event_root_code,
       coalesce(a.points, 0) AS points, coalesce(b.points, 0) AS prev_points,
       round(coalesce(a.points, 0) - coalesce(b.points, 0), 9) AS change
FROM k
LEFT JOIN c a ON a.action_state = k.action_state AND a.actor_type = k.actor_type
             AND a.month_year = k.month_year AND a.code IS NOT DISTINCT FROM k.code
LEFT JOIN c b ON b.action_state = k.action_state AND b.actor_type = k.actor_type
             AND b.month_year = k.prev_month AND b.code IS NOT DISTINCT FROM k.code"""

_HISTORY_ROWS = backfill_rows(
    f"({CONSOLIDATE_EVENT_HISTORY_SQL})",
    ", score, SQLDATE AS date_text, Actor1Code, Actor2Code, EventRootCode, ActionGeo_Lat, ActionGeo_Long")
_DATED = f"""
  SELECT *, CAST(try_strptime(date_text, '%Y%m%d') AS DATE) AS day FROM ({_HISTORY_ROWS})
  WHERE regexp_full_match(date_text, '[0-9]{{8}}') AND try_strptime(date_text, '%Y%m%d') IS NOT NULL"""

CONFLICT_ALERTS_SQL = f"""
WITH d AS (SELECT action_state, day, count(*) FILTER (score < 0) AS conflicts FROM ({_DATED}) GROUP BY ALL),
f AS (SELECT action_state, min(day) AS first FROM d GROUP BY ALL),
b AS (
  SELECT d.action_state, d.day, d.conflicts, coalesce(sum(o.conflicts), 0) AS s, coalesce(sum(o.conflicts * o.conflicts), 0) AS q
  FROM d JOIN f ON f.action_state = d.action_state AND d.day >= f.first + 28
  LEFT JOIN d o ON o.action_state = d.action_state AND o.day BETWEEN d.day - 28 AND d.day - 1
  WHERE d.conflicts >= 5 GROUP BY ALL)
SELECT action_state, day, conflicts, s / 28 AS expected, sqrt(28 * q - s * s) / 28 AS spread
FROM b WHERE 28 * conflicts > s AND (28 * conflicts - s) * (28 * conflicts - s) > 9 * (28 * q - s * s)"""

EVENT_FOLLOW_UPS_SQL = f"""
WITH o AS (
  SELECT DISTINCT least(Actor1Code, Actor2Code) AS a, greatest(Actor1Code, Actor2Code) AS b, day, EventRootCode AS code
  FROM ({_DATED}) WHERE Actor2Code <> 'null' AND EventRootCode <> ''),
f AS (
  SELECT DISTINCT o.*, n.code AS next_code FROM o JOIN o n
  ON n.a = o.a AND n.b = o.b AND n.day BETWEEN o.day + 1 AND o.day + 30),
c AS (SELECT code, count(*) AS cases FROM o GROUP BY ALL),
n AS (SELECT next_code, count(*) AS followed_by_it FROM f GROUP BY ALL)
SELECT code, next_code, cases, count(*) AS followed, count(*) / cases AS share,
       count(*) / cases / (followed_by_it / (SELECT count(*) FROM o)) AS lift
FROM f JOIN c USING (code) JOIN n USING (next_code) GROUP BY code, next_code, cases, followed_by_it"""

_DEGREES = "regexp_full_match(trim({0}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND abs(TRY_CAST(trim({0}) AS DOUBLE)) <= {1}"
LOCAL_CONFLICT_MAP_SQL = f"""
WITH e AS (
  SELECT year, score, floor(TRY_CAST(trim(ActionGeo_Lat) AS DOUBLE) * 2) / 2 AS south,
         floor(TRY_CAST(trim(ActionGeo_Long) AS DOUBLE) * 2) / 2 AS west
  FROM ({_HISTORY_ROWS})
  WHERE year IS NOT NULL AND {_DEGREES.format('ActionGeo_Lat', 90)} AND {_DEGREES.format('ActionGeo_Long', 180)}),
y AS (SELECT year, CAST(sum(CAST(score AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS m, stddev_pop(score) AS s FROM e GROUP BY ALL),
c AS (SELECT year, south, west, count(*) AS events FROM e GROUP BY ALL)
SELECT c.year, c.south, c.west, c.events, count(*) AS near_events,
       CAST(sum(CAST(e.score AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS near_score,
       CASE WHEN s > 0 THEN (CAST(sum(CAST(e.score AS DECIMAL(18, 6))) AS DOUBLE) / count(*) - m) * sqrt(count(*)) / s END AS z
FROM c JOIN e ON e.year = c.year AND abs(e.south - c.south) <= 0.5 AND abs(e.west - c.west) <= 0.5
JOIN y ON y.year = c.year
GROUP BY c.year, c.south, c.west, c.events, m, s"""

PUBLISH_STATE_PAGES_SQL = f"""
WITH r AS (SELECT * FROM ({STATE_IMPACT_REPORT_SQL}) WHERE month_year IS NOT NULL),
l AS (
  SELECT action_state, actor_type, max(month_year) AS month_year, max_by(impact_score, month_year) AS impact_score,
         max_by(verdict, month_year) AS verdict
  FROM r GROUP BY ALL),
p AS (
  SELECT action_state, max(month_year) AS month_year,
         list({{'actor_type': actor_type, 'label': label, 'month_year': month_year, 'impact_score': impact_score,
               'verdict': verdict}} ORDER BY actor_type) AS roles
  FROM l LEFT JOIN role_codes ON code = actor_type GROUP BY ALL),
a AS ({SUPPORTERS_AND_CHALLENGERS_SQL}), s AS ({TOP_STORIES_BY_STATE_SQL})
SELECT action_state, month_year, roles,
  coalesce((SELECT list(actor_name ORDER BY rank, actor_name) FROM a WHERE side = 'supports'
            AND a.action_state = p.action_state AND a.year = p.month_year // 100), []) AS supporters,
  coalesce((SELECT list(actor_name ORDER BY rank, actor_name) FROM a WHERE side = 'challenges'
            AND a.action_state = p.action_state AND a.year = p.month_year // 100), []) AS challengers,
  coalesce((SELECT list(sourceurl ORDER BY rank, sourceurl) FROM s
            WHERE s.action_state = p.action_state AND s.month_year = p.month_year), []) AS stories
FROM p"""
