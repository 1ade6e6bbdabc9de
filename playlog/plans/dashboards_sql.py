"""Reference SQL (DuckDB) for the exact dashboard aggregates."""

from playlog.plans.normalize_sql import PLAYER_SETUP_FIELDS_SQL, TUNING_FIELDS_SQL, VOD_SETUP_FIELDS_SQL, category_sql
from playlog.plans.sqltext import local, sec, ts

ERROR_CATEGORY_DAILY_COUNTS_SQL = f"""
SELECT CAST({local('date', 'utc')} AS DATE) AS day, content_type, code_http,
       {category_sql('x_srm_error_message')} AS error_category, count(*) AS failures, count(DISTINCT carteId) AS cards
FROM ({TUNING_FIELDS_SQL}) WHERE error = 'true' AND {ts('date')} IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

CATCHUP_FUNNEL_DAILY_SQL = f"""
WITH h AS (SELECT CAST({local('date', 'utc')} AS DATE) AS day, method, code_http, ondemand_session_id FROM catchup_http),
s AS (SELECT CAST({local('date', 'utc')} AS DATE) AS day FROM catchup_start),
days AS (SELECT day FROM h WHERE day IS NOT NULL UNION SELECT day FROM s WHERE day IS NOT NULL)
SELECT d.day,
  (SELECT count(*) FROM h WHERE h.day = d.day AND method = 'GET') AS lookups,
  (SELECT count(*) FROM h WHERE h.day = d.day AND method = 'GET' AND code_http IS NOT NULL AND code_http <> ''
     AND code_http <> '200 OK') AS lookup_failures,
  (SELECT count(*) FROM h WHERE h.day = d.day AND method = 'POST') AS requests,
  (SELECT count(*) FROM h WHERE h.day = d.day AND method = 'POST' AND code_http IS NOT NULL AND code_http <> ''
     AND code_http <> '200 OK') AS request_failures,
  (SELECT count(*) FROM s WHERE s.day = d.day) AS starts,
  (SELECT count(DISTINCT ondemand_session_id) FROM h WHERE h.day = d.day AND method = 'DELETE') AS teardown_sessions
FROM days d
"""

TOP_ASSETS_DAILY_SQL = f"""
WITH c AS (
  SELECT CAST({local('date', 'utc')} AS DATE) AS day, content_name, count(*) AS plays, count(DISTINCT carteId) AS cards
  FROM ({PLAYER_SETUP_FIELDS_SQL})
  WHERE {ts('date')} IS NOT NULL AND content_name IS NOT NULL AND NOT contains(content_name, 'PUB')
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, content_name ASC) AS INTEGER) AS rank FROM c)
SELECT day, rank, content_name, plays, cards FROM r WHERE rank <= 10
"""

SETUP_PLAYER_PAIRS_SQL = f"""
SELECT s.date AS setup_date, p.date AS player_date, p.content_name, p.carteId,
       {sec('p.date', 'local')} - {sec('s.date', 'local')} AS gap_s
FROM ({VOD_SETUP_FIELDS_SQL}) s JOIN ({PLAYER_SETUP_FIELDS_SQL}) p
  ON s.content_name = p.content_name AND s.carteId = p.carteId
 AND {sec('p.date', 'local')} - {sec('s.date', 'local')} >= 0 AND {sec('p.date', 'local')} - {sec('s.date', 'local')} < 60
"""
