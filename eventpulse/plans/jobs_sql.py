"""What the jobs of :mod:`eventpulse.plans.jobs` return, stated as plain SQL.

Each constant is a DuckDB query over the feed's tables registered as views under
their table names. The test suite runs them next to the Spark jobs and compares the
rows. They restate the rules independently of the Spark code, and are not used by
the jobs themselves.
"""

from __future__ import annotations

_ROLES = "('COP', 'GOV', 'JUD', 'BUS', 'CRM', 'DEV', 'EDU', 'ENV', 'HLH', 'LEG', 'MED', 'MNC')"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_INT = "'[+-]?[0-9]+'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_DEC}) THEN CAST(trim({c}) AS DOUBLE) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_INT}) THEN TRY_CAST({c} AS INTEGER) END"


def _parsed(table: str) -> str:
    return f"""
  SELECT *, {_num('GoldsteinScale')} AS score, substr(ActionGeo_ADM1Code, 3) AS st,
         {_int('Year')} AS yr, {_int('MonthYear')} AS my, {_int('SQLDATE')} AS sd
  FROM {table}"""


BACKFILL_KEPT = f"""
  SELECT GLOBALEVENTID, sd AS sqldate, yr AS year, my AS month_year,
         Actor1Type1Code AS actor_type, st AS action_state,
         CAST((score + 10) / 20 AS DECIMAL(18, 12)) AS norm{{carry}}
  FROM ({_parsed('{table}')})
  WHERE ActionGeo_CountryCode = 'US' AND Actor1Code <> 'null'
    AND Actor1Type1Code IN {_ROLES} AND score > -20 AND st <> ''"""

UPDATE_KEPT = f"""
  SELECT GLOBALEVENTID, sd AS sqldate, yr AS year, my AS month_year,
         Actor1Type1Code AS actor_type, st AS action_state,
         CAST((score + 10.000005) / 20.00001 AS DECIMAL(18, 12)) AS norm{{carry}}
  FROM ({_parsed('{table}')})
  WHERE Actor1Geo_CountryCode = 'US' AND Actor1Code <> 'null'
    AND Actor1Type1Code IN {_ROLES} AND score > -20
    AND regexp_full_match(st, '[a-zA-Z]+') AND yr IS NOT NULL AND my IS NOT NULL"""


def backfill_rows(table: str = "archive_events", carry: str = "") -> str:
    return BACKFILL_KEPT.replace("{table}", table).replace("{carry}", carry)


def update_rows(table: str = "update_events", carry: str = "") -> str:
    return UPDATE_KEPT.replace("{table}", table).replace("{carry}", carry)


_KEYS = "action_state, year, month_year, actor_type"

BACKFILL_SUMMARY = f"""
  SELECT {_KEYS}, count(DISTINCT GLOBALEVENTID) AS events_count, sum(norm) AS norm_scale
  FROM ({backfill_rows()}) GROUP BY ALL"""

UPDATE_DELTA = f"""
  SELECT {_KEYS}, count(*) AS events_count, sum(norm) AS norm_scale
  FROM ({update_rows()}) GROUP BY ALL"""

CURRENT_SUMMARY = f"""
  SELECT {_KEYS}, sum(events_count) AS events_count, sum(norm_scale) AS norm_scale
  FROM (SELECT * FROM ({BACKFILL_SUMMARY}) UNION ALL SELECT * FROM ({UPDATE_DELTA}))
  GROUP BY ALL"""

BACKFILL_MONTHLY_SUMMARY_SQL = f"""
SELECT {_KEYS}, events_count, CAST(norm_scale AS DOUBLE) AS norm_scale
FROM ({BACKFILL_SUMMARY})"""

YEARLY_SUMMARY_SQL = f"""
SELECT action_state, year, actor_type, count(DISTINCT GLOBALEVENTID) AS events_count,
       CAST(sum(norm) AS DOUBLE) AS norm_scale
FROM ({backfill_rows()}) GROUP BY ALL"""

UPDATE_FILE_DELTAS_SQL = f"""
SELECT source_file, {_KEYS}, count(*) AS events_count, CAST(sum(norm) AS DOUBLE) AS norm_scale
FROM ({update_rows(carry=', source_file')}) GROUP BY ALL"""

APPLY_UPDATE_FILES_SQL = f"""
SELECT {_KEYS}, events_count, CAST(norm_scale AS DOUBLE) AS norm_scale
FROM ({CURRENT_SUMMARY})"""

MERGE_SUMMARY_UPDATE_ONLY_SQL = f"""
SELECT b.action_state, b.year, b.month_year, b.actor_type,
       b.events_count + coalesce(d.events_count, 0) AS events_count,
       CAST(b.norm_scale + coalesce(d.norm_scale, 0) AS DOUBLE) AS norm_scale
FROM ({BACKFILL_SUMMARY}) b
LEFT JOIN ({UPDATE_DELTA}) d
  ON b.action_state IS NOT DISTINCT FROM d.action_state AND b.year IS NOT DISTINCT FROM d.year
 AND b.month_year IS NOT DISTINCT FROM d.month_year AND b.actor_type = d.actor_type"""

PRESET_DIFFERENCE_REPORT_SQL = f"""
WITH b AS ({BACKFILL_SUMMARY}),
u AS (SELECT {_KEYS}, count(*) AS events_count, sum(norm) AS norm_scale
      FROM ({update_rows('archive_events')}) GROUP BY ALL)
SELECT coalesce(b.action_state, u.action_state) AS action_state,
       coalesce(b.year, u.year) AS year,
       coalesce(b.month_year, u.month_year) AS month_year,
       coalesce(b.actor_type, u.actor_type) AS actor_type,
       b.events_count AS backfill_count, CAST(b.norm_scale AS DOUBLE) AS backfill_sum,
       u.events_count AS update_count, CAST(u.norm_scale AS DOUBLE) AS update_sum
FROM b FULL JOIN u
  ON b.action_state IS NOT DISTINCT FROM u.action_state AND b.year IS NOT DISTINCT FROM u.year
 AND b.month_year IS NOT DISTINCT FROM u.month_year AND b.actor_type = u.actor_type"""

MONTHLY_IMPACT_SCORES_SQL = f"""
SELECT {_KEYS}, events_count, CAST(norm_scale AS DOUBLE) AS norm_scale,
       CAST(norm_scale AS DOUBLE) / events_count * 100 AS impact_score
FROM ({CURRENT_SUMMARY})"""

LABEL_ROLES_SQL = f"""
SELECT s.*, r.label, r.on_form FROM ({BACKFILL_MONTHLY_SUMMARY_SQL}) s
LEFT JOIN role_codes r ON r.code = s.actor_type"""

CLEAN_EVENTS_BACKFILL_SQL = f"""
SELECT GLOBALEVENTID, sqldate, year, month_year, actor_type, action_state,
       CAST(norm AS DOUBLE) AS norm FROM ({backfill_rows()})"""

CLEAN_EVENTS_UPDATE_SQL = f"""
SELECT GLOBALEVENTID, sqldate, year, month_year, actor_type, action_state,
       CAST(norm AS DOUBLE) AS norm FROM ({update_rows()})"""

COUNT_CLEAN_EVENTS_SQL = f"""
SELECT 'BACKFILL' AS preset, count(*) AS kept_rows FROM ({backfill_rows()})
UNION ALL
SELECT 'UPDATE', count(*) FROM ({update_rows()})"""

PROJECT_ARCHIVE_EVENTS_SQL = f"""
SELECT GLOBALEVENTID, {_int('SQLDATE')} AS SQLDATE, {_int('MonthYear')} AS MonthYear, Year,
       Actor1Code, Actor1Type1Code, ActionGeo_FullName, ActionGeo_CountryCode,
       ActionGeo_ADM1Code, Actor1Geo_CountryCode, {_num('GoldsteinScale')} AS GoldsteinScale
FROM archive_events"""

PROJECT_UPDATE_EVENTS_SQL = f"""
SELECT GLOBALEVENTID, {_int('SQLDATE')} AS sqldate, MonthYear, Year, Actor1Code,
       Actor1Type1Code, ActionGeo_FullName, ActionGeo_ADM1Code, Actor1Geo_CountryCode,
       {_num('GoldsteinScale')} AS goldsteinscale
FROM update_events"""

UNION_ARCHIVE_ERAS_SQL = f"""
SELECT * EXCLUDE (source_file) FROM (
  SELECT *, 'monthly' AS era FROM ({PROJECT_ARCHIVE_EVENTS_SQL.replace('FROM archive_events', ', source_file FROM archive_events')})
  WHERE source_file LIKE '%.csv'
  UNION ALL
  SELECT *, 'daily' AS era FROM ({PROJECT_ARCHIVE_EVENTS_SQL.replace('FROM archive_events', ', source_file FROM archive_events')})
  WHERE source_file LIKE '%.export.CSV')"""

YEARLY_TONE_SUMMARY_SQL = f"""
SELECT substr(ActionGeo_ADM1Code, 3) AS action_state, {_int('Year')} AS year,
       Actor1Type1Code AS actor_type, count(DISTINCT GLOBALEVENTID) AS events_count,
       avg({_num('GoldsteinScale')}) AS goldstein_scale, avg({_num('AvgTone')}) AS avg_tone
FROM archive_events
WHERE ActionGeo_CountryCode = 'US' AND Actor1Code <> 'null' AND Actor1Type1Code <> 'null'
  AND ActionGeo_ADM1Code IS NOT NULL
GROUP BY ALL"""


def _series(since: int) -> str:
    return f"""
  SELECT *, row_number() OVER w AS point, count(*) OVER (PARTITION BY action_state, actor_type) AS points,
         lag(month_year) OVER w AS prev_month, lag(norm_scale) OVER w AS prev_sum,
         lag(events_count) OVER w AS prev_cnt
  FROM ({CURRENT_SUMMARY}) WHERE year >= {since}
  WINDOW w AS (PARTITION BY action_state, actor_type ORDER BY month_year)"""


_UP = ("CASE WHEN CAST(norm_scale AS DECIMAL(27, 12)) * CAST(prev_cnt AS DECIMAL(10, 0)) >= "
       "CAST(prev_sum AS DECIMAL(27, 12)) * CAST(events_count AS DECIMAL(10, 0)) THEN 1 ELSE 0 END")

TREND_VERDICTS_SQL = f"""
SELECT action_state, actor_type, month_year AS last_month, prev_month, {_UP} AS verdict
FROM ({_series(2013)}) WHERE point = points AND points >= 3"""

ROLLING_VERDICTS_SQL = f"""
SELECT action_state, actor_type, month_year, {_UP} AS verdict
FROM ({_series(2013)}) WHERE point >= 3"""

STATE_IMPACT_REPORT_SQL = f"""
SELECT s.action_state, s.actor_type, s.month_year,
       CAST(s.norm_scale AS DOUBLE) / s.events_count * 100 AS impact_score,
       CAST(s.point AS INTEGER) AS point, v.verdict
FROM ({_series(2013)}) s LEFT JOIN ({TREND_VERDICTS_SQL}) v USING (action_state, actor_type)"""

STATE_ROLE_SLICE_SQL = f"""
SELECT {_KEYS}, events_count, CAST(norm_scale AS DOUBLE) AS norm_scale,
       CAST(row_number() OVER (ORDER BY month_year, actor_type) AS INTEGER) AS ord
FROM ({CURRENT_SUMMARY}) WHERE action_state = 'CA' AND actor_type = 'GOV' AND year >= 2010"""

MONTH_OVER_MONTH_CHANGES_SQL = f"""
SELECT action_state, actor_type, month_year, impact_score,
       lag(month_year) OVER w AS prev_month, lag(impact_score) OVER w AS prev_score,
       impact_score - lag(impact_score) OVER w AS change
FROM (SELECT *, CAST(norm_scale AS DOUBLE) / events_count * 100 AS impact_score
      FROM ({CURRENT_SUMMARY}) WHERE month_year IS NOT NULL)
WINDOW w AS (PARTITION BY action_state, actor_type ORDER BY month_year)"""

TOP_STATES_BY_MONTH_ROLE_SQL = f"""
SELECT month_year, actor_type, action_state, CAST(rnk AS INTEGER) AS rank,
       CAST(norm_scale AS DOUBLE) / events_count * 100 AS impact_score, events_count
FROM (SELECT *, rank() OVER (PARTITION BY month_year, actor_type
                             ORDER BY CAST(norm_scale AS DECIMAL(38, 12)) / events_count DESC) AS rnk
      FROM ({CURRENT_SUMMARY}) WHERE events_count >= 1 AND month_year IS NOT NULL)
WHERE rnk <= 10"""

NATIONAL_ROLE_INDEX_SQL = f"""
SELECT month_year, actor_type, sum(events_count) AS events_count,
       CAST(sum(norm_scale) AS DOUBLE) AS norm_scale,
       CAST(sum(norm_scale) AS DOUBLE) / sum(events_count) * 100 AS impact_score,
       CAST(count(DISTINCT action_state) AS INTEGER) AS states
FROM ({CURRENT_SUMMARY}) WHERE month_year IS NOT NULL GROUP BY ALL"""

ROLE_MIX_BY_STATE_MONTH_SQL = f"""
SELECT action_state, month_year, actor_type, events_count,
       events_count / sum(events_count) OVER (PARTITION BY action_state, month_year) AS share
FROM ({CURRENT_SUMMARY}) WHERE month_year IS NOT NULL"""

SERVE_REPORT_REQUESTS_SQL = f"""
WITH s10 AS ({_series(2010)}), s13 AS ({_series(2013)}),
v AS (
  SELECT 10 AS since, action_state, actor_type, month_year,
         CAST(norm_scale AS DOUBLE) / events_count * 100 AS impact_score,
         CASE WHEN points >= 3 THEN max(CASE WHEN point = points THEN {_UP} END)
              OVER (PARTITION BY action_state, actor_type) END AS verdict
  FROM s10
  UNION ALL
  SELECT 13, action_state, actor_type, month_year,
         CAST(norm_scale AS DOUBLE) / events_count * 100,
         CASE WHEN points >= 3 THEN max(CASE WHEN point = points THEN {_UP} END)
              OVER (PARTITION BY action_state, actor_type) END
  FROM s13),
r AS (SELECT request_id, upper(location) AS st, coalesce(roles, []) AS roles
      FROM report_requests WHERE route = 'results')
SELECT r.request_id, v.actor_type, v.month_year, v.impact_score, CAST(v.verdict AS INTEGER) AS verdict
FROM r JOIN v ON v.action_state = r.st
WHERE (len(r.roles) = 1 AND v.since = 10 AND v.actor_type = r.roles[1])
   OR (len(r.roles) <> 1 AND v.since = 13 AND (len(r.roles) = 0 OR list_contains(r.roles, v.actor_type)))"""

LATEST_EVENTS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(rnk AS INTEGER) AS rank, eventid, date, actor_name, sourceurl FROM (
  SELECT Actor1Geo_CountryCode AS country, TRY_CAST(GLOBALEVENTID AS BIGINT) AS eventid,
         {_int('SQLDATE')} AS date, Actor1Name AS actor_name, SOURCEURL AS sourceurl,
         row_number() OVER (PARTITION BY Actor1Geo_CountryCode
                            ORDER BY {_int('SQLDATE')} DESC NULLS LAST,
                                     TRY_CAST(GLOBALEVENTID AS BIGINT) DESC NULLS LAST) AS rnk
  FROM update_events WHERE Actor1Geo_CountryCode IS NOT NULL)
WHERE rnk <= 10"""

LATEST_EVENTS_FOR_REQUESTS_SQL = f"""
SELECT r.request_id, l.rank, l.eventid, l.date, l.actor_name, l.sourceurl
FROM report_requests r JOIN ({LATEST_EVENTS_BY_COUNTRY_SQL}) l ON l.country = r.location
WHERE r.route = 'output'"""
