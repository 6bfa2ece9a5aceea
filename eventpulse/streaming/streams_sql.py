"""What the streaming jobs hold after the whole stream, stated as DuckDB SQL over the
feed's tables (registered as views under their table names). Used by the tests only."""

from __future__ import annotations

from eventpulse.plans.audits_sql import PARSE_MANIFEST_TARGETS_SQL
from eventpulse.plans.jobs_sql import update_rows

STREAM_DISTINCT_EVENT_COUNTS_SQL = f"""
SELECT action_state, year, month_year, actor_type, count(*) AS events_count,
       CAST(sum(norm) AS DOUBLE) AS norm_scale
FROM (SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID, action_state, year, month_year, actor_type
                                   ORDER BY landed_at DESC, norm ASC) AS rn
      FROM ({update_rows(carry=', landed_at')}))
WHERE rn = 1 GROUP BY ALL"""

STREAM_FILE_ARRIVAL_AUDIT_SQL = """
WITH f AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
         try_strptime(substr(source_file, 1, 14), '%Y%m%d%H%M%S') AS stamp
  FROM update_events GROUP BY source_file)
SELECT source_file, stamp, landed_at, rows,
       CAST(floor((epoch_us(landed_at) - epoch_us(stamp)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM f g WHERE g.stamp > f.stamp AND g.landed_at < f.landed_at) AS out_of_order
FROM f"""

STREAM_MANIFEST_TARGETS_SQL = f"""
SELECT file_name, arg_min(url, (fetched_at, snapshot_id)) AS url,
       arg_min(snapshot_id, (fetched_at, snapshot_id)) AS first_snapshot_id,
       min(fetched_at) AS first_fetched_at
FROM ({PARSE_MANIFEST_TARGETS_SQL}) WHERE file_name IS NOT NULL GROUP BY file_name"""
