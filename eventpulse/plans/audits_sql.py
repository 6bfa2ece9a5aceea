"""What the audit and feed jobs return, stated as DuckDB SQL over the feed's tables
(registered as views under their table names). Used by the test suite only."""

from __future__ import annotations

from eventpulse.plans.jobs_sql import backfill_rows, _int, _num, update_rows
from eventpulse.schemas import ARCHIVE_FIELDS

_FIELDS = ", ".join(ARCHIVE_FIELDS)

DUPLICATE_EVENT_AUDIT_SQL = f"""
WITH r AS (
  SELECT GLOBALEVENTID, 1 AS a, 0 AS u, to_json(struct_pack({_FIELDS})) AS v FROM archive_events
  UNION ALL
  SELECT GLOBALEVENTID, 0, 1, to_json(struct_pack({_FIELDS})) FROM update_events)
SELECT GLOBALEVENTID, sum(a) AS archive_rows, sum(u) AS update_rows, count(DISTINCT v) AS versions
FROM r GROUP BY GLOBALEVENTID HAVING count(*) > 1"""

LATE_EVENT_LAG_SQL = f"""
SELECT fm AS file_month, CAST((fm // 100 - em // 100) * 12 + (fm % 100 - em % 100) AS INTEGER) AS lag_months,
       count(*) AS rows
FROM (SELECT {_int('MonthYear')} AS em, {_int('substr(source_file, 1, 6)')} AS fm FROM update_events)
WHERE em IS NOT NULL GROUP BY ALL"""

_DOMAIN_ROWS = """
  SELECT TRY_CAST(substr(DATEADDED, 1, 4) AS INTEGER) AS year,
         lower(regexp_extract(SOURCEURL, '://([^/?#:]*)', 1)) AS domain, GLOBALEVENTID
  FROM (SELECT GLOBALEVENTID, SOURCEURL, DATEADDED FROM archive_events
        UNION ALL SELECT GLOBALEVENTID, SOURCEURL, DATEADDED FROM update_events)
  WHERE contains(SOURCEURL, '://')"""

SOURCE_DOMAIN_COUNTS_SQL = f"""
SELECT year, domain, count(*) AS rows, count(DISTINCT GLOBALEVENTID) AS events
FROM ({_DOMAIN_ROWS}) GROUP BY ALL"""

REGION_CODE_FORMAT_SQL = """
SELECT code, substr(code, 1, 2) || '-' || substr(code, 3) AS formatted, substr(code, 3) AS state
FROM (SELECT ActionGeo_ADM1Code AS code FROM archive_events
      UNION SELECT ActionGeo_ADM1Code FROM update_events) WHERE code IS NOT NULL"""


def _checks(table: str, with_stamp: bool) -> str:
    date_ok = ("(regexp_full_match(SQLDATE, '[0-9]{8}') AND "
               "strftime(try_strptime(SQLDATE, '%Y%m%d'), '%Y%m%d') = SQLDATE)")
    parts = [
        ("GLOBALEVENTID", "regexp_full_match(GLOBALEVENTID, '[0-9]+') AND "
         "TRY_CAST(GLOBALEVENTID AS BIGINT) IS NOT NULL", "GLOBALEVENTID"),
        ("SQLDATE", date_ok, "SQLDATE"),
        ("MonthYear", "MonthYear = substr(SQLDATE, 1, 6)", "MonthYear"),
        ("Year", "Year = substr(SQLDATE, 1, 4)", "Year"),
        ("GoldsteinScale", f"GoldsteinScale IS NULL OR ({_num('GoldsteinScale')}) IS NOT NULL",
         "GoldsteinScale"),
    ]
    if with_stamp:
        parts.append(("DATEADDED", "DATEADDED = substr(source_file, 1, 14)", "DATEADDED"))
    return "\nUNION ALL\n".join(
        f"SELECT GLOBALEVENTID, source_file, '{f}' AS field, {v} AS value FROM {table} "
        f"WHERE NOT coalesce({ok}, false)"
        for f, ok, v in parts
    )


VALIDATE_ARCHIVE_ROWS_SQL = _checks("archive_events", False)
VALIDATE_UPDATE_ROWS_SQL = _checks("update_events", True)

SCAN_ARCHIVE_ERA_SQL = "SELECT * FROM archive_events WHERE source_file GLOB '*.csv'"

_TOKENS = "list_filter(string_split_regex(regexp_replace(line, '\\r$', ''), ' +'), lambda x: x <> '')"

PARSE_MANIFEST_TARGETS_SQL = f"""
SELECT snapshot_id, fetched_at,
       CASE WHEN len(t) >= 3 AND regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS size,
       CASE WHEN len(t) >= 3 THEN t[2] END AS md5,
       CASE WHEN len(t) >= 3 THEN t[3] END AS url,
       CASE WHEN len(t) >= 3 THEN regexp_replace(string_split(t[3], '/')[-1], '\\.zip$', '') END AS file_name
FROM (SELECT snapshot_id, fetched_at, {_TOKENS} AS t FROM feed_manifests WHERE line_no = 1)"""

CATCH_UP_MISSED_FILES_SQL = f"""
WITH t AS (SELECT * FROM ({PARSE_MANIFEST_TARGETS_SQL}) WHERE file_name IS NOT NULL),
a AS (SELECT file_name, arg_min(url, (fetched_at, snapshot_id)) AS url, min(fetched_at) AS first_listed_at
      FROM t GROUP BY file_name)
SELECT * FROM a WHERE file_name NOT IN (
  SELECT regexp_replace(string_split(path, '/')[-1], '\\.zip$', '') FROM feed_files
  UNION SELECT source_file FROM update_events)"""


def _drop_rows(preset: str, table: str, steps: list[tuple[str, str]]) -> str:
    out, passed = [], "true"
    for i, (name, pred) in enumerate(steps, 1):
        ok = f"coalesce({pred}, false)"
        out.append(
            f"SELECT '{preset}' AS preset, {i} AS step, '{name}' AS rule, "
            f"count_if({passed}) AS rows_in, count_if({passed} AND NOT {ok}) AS rows_dropped "
            f"FROM (SELECT *, {_num('GoldsteinScale')} AS score, substr(ActionGeo_ADM1Code, 3) AS st FROM {table})"
        )
        passed = f"{passed} AND {ok}"
    return "\nUNION ALL\n".join(out)


_ROLE_LIST = "('COP', 'GOV', 'JUD', 'BUS', 'CRM', 'DEV', 'EDU', 'ENV', 'HLH', 'LEG', 'MED', 'MNC')"
_COMMON = [
    ("actor", "Actor1Code IS NOT NULL AND Actor1Code <> 'null'"),
    ("role", f"Actor1Type1Code IN {_ROLE_LIST}"),
    ("score", "score IS NOT NULL AND score > -20"),
]
FILTER_DROP_COUNTS_SQL = (
    _drop_rows("BACKFILL", "archive_events",
               [("country", "ActionGeo_CountryCode = 'US'"), *_COMMON,
                ("state", "st IS NOT NULL AND st <> ''")])
    + "\nUNION ALL\n"
    + _drop_rows("UPDATE", "update_events",
                 [("country", "Actor1Geo_CountryCode = 'US'"), *_COMMON,
                  ("state", "regexp_full_match(st, '[a-zA-Z]+')"),
                  ("period", f"{_int('Year')} IS NOT NULL AND {_int('MonthYear')} IS NOT NULL")])
)

APPROX_SCORE_EXACT_COUNTS_SQL = f"""
SELECT actor_type, count(*) AS n FROM (
  SELECT actor_type FROM ({backfill_rows()}) UNION ALL SELECT actor_type FROM ({update_rows()}))
GROUP BY ALL"""
