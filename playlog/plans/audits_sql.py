"""Reference SQL (DuckDB) for the data-quality audits and diagnostic traces."""

from playlog.plans.ondemand_sql import first_day
from playlog.plans.sqltext import day, local, sec, ts

_PAT_OK = "'[+-]?[0-9]+'"


DUPLICATE_LOG_LINES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, replace(substr(date, 1, 10), '/', '-') AS day, sum(copies)::BIGINT AS rows,
       count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS repeated, max(copies)::BIGINT AS worst
FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL)
GROUP BY 2
""" for t in ("usrm_rx", "usrm_tx", "gateway_snmp", "resource_grant", "session_assign", "session_end"))

LOG_ROW_VALIDATION_SQL = f"""
SELECT * FROM (
 SELECT 'usrm_rx' AS table_name, date, ondemand_session_id,
  CASE WHEN {ts('date')} IS NULL THEN 'bad_date'
       WHEN ondemand_session_id IS NULL THEN 'no_session'
       WHEN mode IS NULL OR mode NOT IN ('unicast', 'multicast', 'teardown') THEN 'bad_mode'
       WHEN mode <> 'teardown' AND (bitrate IS NULL OR NOT regexp_full_match(bitrate, {_PAT_OK})) THEN 'bad_bitrate'
  END AS reason FROM usrm_rx
 UNION ALL
 SELECT 'usrm_tx', date, ondemand_session_id,
  CASE WHEN {ts('date')} IS NULL THEN 'bad_date'
       WHEN ondemand_session_id IS NULL THEN 'no_session'
       WHEN code IS NULL OR code NOT IN ('reservation', 'teardown_or_ok', 'error') THEN 'bad_code'
  END FROM usrm_tx
 UNION ALL
 SELECT 'gateway_snmp', date, CAST(NULL AS VARCHAR),
  CASE WHEN {ts('date')} IS NULL THEN 'bad_date'
       WHEN state IS NULL OR state NOT IN ('Alarm', 'OK') THEN 'bad_state'
  END FROM gateway_snmp
) WHERE reason IS NOT NULL
"""

GRANT_REQUEST_RECONCILIATION_SQL = """
WITH e AS (SELECT ondemand_session_id, ip_rfgw, port_rfgw, count(*) AS a FROM resource_grant GROUP BY ALL),
x AS (SELECT ondemand_session_id, ip_rfgw, port_rfgw, count(*) AS b FROM usrm_rx WHERE mode = 'unicast' GROUP BY ALL),
j AS (SELECT coalesce(e.ondemand_session_id, x.ondemand_session_id) AS ondemand_session_id,
             coalesce(e.ip_rfgw, x.ip_rfgw) AS ip_rfgw, coalesce(e.port_rfgw, x.port_rfgw) AS port_rfgw,
             coalesce(a, 0) AS a, coalesce(b, 0) AS b
      FROM e FULL OUTER JOIN x ON e.ondemand_session_id IS NOT DISTINCT FROM x.ondemand_session_id
       AND e.ip_rfgw IS NOT DISTINCT FROM x.ip_rfgw AND e.port_rfgw IS NOT DISTINCT FROM x.port_rfgw)
SELECT CASE WHEN a > b THEN 'expected_only' ELSE 'actual_only' END AS side, ondemand_session_id, ip_rfgw, port_rfgw,
       abs(a - b) AS n
FROM j WHERE a <> b
"""

RESERVATION_TRACE_SQL = f"""
SELECT g.ondemand_session_id AS ondemand_session_id_2v, g.date AS date_2v, tx.date AS date_tx,
       tx.ip_rfgw AS ip_rfgw_tx, tx.port_rfgw AS port_rfgw_tx, rx.bitrate AS bitrate_rx,
       p.date AS date_player, p.url AS url_player, c.date AS date_catchup_start, c.content_name AS content_name_catchup
FROM (SELECT * FROM resource_grant WHERE {day('date')} = {first_day('resource_grant')}) g
LEFT JOIN usrm_rx rx ON rx.ondemand_session_id = g.ondemand_session_id AND rx.bitrate IS NOT NULL
LEFT JOIN usrm_tx tx ON rx.ondemand_session_id = tx.ondemand_session_id
     AND tx.code <> 'teardown_or_ok' AND tx.code <> 'error'
LEFT JOIN player_setup p ON p.ip_rfgw = tx.ip_rfgw AND p.port_rfgw = tx.port_rfgw
     AND {sec('p.date', 'utc')} - {sec('tx.date', 'local')} >= 0 AND {sec('p.date', 'utc')} - {sec('tx.date', 'local')} < 30
LEFT JOIN catchup_start c ON c.control_session = g.ondemand_session_id
"""
