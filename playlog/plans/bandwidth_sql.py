"""Reference SQL (DuckDB) for the bandwidth reports, written as plain joins and filters."""

from playlog.plans.sqltext import floor_s, gateway, sec, ts

REFUSALS = f"""
SELECT r.date AS date_rx, r.ondemand_session_id, r.bitrate AS bitrate_rx, r.service_group,
       {gateway('r.service_group')} AS rfgw_id, r.ip_rfgw, r.port_rfgw, r.mode AS mode_rx,
       x.code_http AS code_http_tx, x.cseq AS cseq_tx
FROM usrm_rx r JOIN usrm_tx x ON r.ondemand_session_id = x.ondemand_session_id
WHERE r.mode = 'unicast' AND x.code = 'error' AND x.code_http = '453 Not Enough Bandwidth'
"""

# Alarm pairing walked row by row with a recursive query: a row starts a pair
# when it is an Alarm and the row before it did not start one.
OUTAGES = f"""
WITH RECURSIVE t AS (
  SELECT object AS rfgw_id, state, {ts('date')} AS at,
         row_number() OVER (PARTITION BY object ORDER BY {ts('date')}, state) AS rn
  FROM gateway_snmp WHERE state IS NOT NULL AND {ts('date')} IS NOT NULL),
walk(rfgw_id, rn, starter) AS (
  SELECT rfgw_id, rn, state = 'Alarm' FROM t WHERE rn = 1
  UNION ALL
  SELECT t.rfgw_id, t.rn, (t.state = 'Alarm' AND NOT w.starter)
  FROM walk w JOIN t ON t.rfgw_id = w.rfgw_id AND t.rn = w.rn + 1)
SELECT a.rfgw_id, a.at AS date_down, b.at AS date_up
FROM walk w JOIN t a ON a.rfgw_id = w.rfgw_id AND a.rn = w.rn
JOIN t b ON b.rfgw_id = w.rfgw_id AND b.rn = w.rn + 1
WHERE w.starter AND b.state = 'OK'
"""

OUTAGE_INTERVALS_SQL = OUTAGES

BANDWIDTH_REFUSALS_SQL = REFUSALS

REFUSALS_IN_OUTAGE_SQL = f"""
WITH q AS ({REFUSALS}), o AS ({OUTAGES})
SELECT o.date_down, o.date_up, q.ondemand_session_id
FROM q JOIN o ON o.rfgw_id = q.rfgw_id AND q.rfgw_id <> ''
 AND (epoch_us(o.date_down) // 1000000) <= {sec('q.date_rx', 'local')}
 AND {sec('q.date_rx', 'local')} < (epoch_us(o.date_up) // 1000000)
"""

REQUESTS_DURING_OUTAGES_SQL = f"""
WITH o AS ({OUTAGES})
SELECT r.date, r.mode, r.ondemand_session_id, {gateway('r.service_group')} AS rfgw_id, o.date_down, o.date_up
FROM usrm_rx r JOIN o ON o.rfgw_id = {gateway('r.service_group')} AND {gateway('r.service_group')} <> ''
 AND (epoch_us(o.date_down) // 1000000) <= {sec('r.date', 'local')}
 AND {sec('r.date', 'local')} < (epoch_us(o.date_up) // 1000000)
"""

BANDWIDTH_ERROR_REPORT_SQL = f"""
WITH p AS ({REFUSALS}), hits AS ({REFUSALS_IN_OUTAGE_SQL})
SELECT {floor_s(ts('p.date_rx'))} AS date,
       coalesce(p.bitrate_rx, 'null') AS bitrate_rx, coalesce(p.service_group, 'null') AS service_group,
       coalesce(p.ip_rfgw, 'null') AS ip_rfgw, coalesce(p.port_rfgw, 'null') AS port_rfgw,
       coalesce(p.rfgw_id, 'null') AS rfgw_id, coalesce(p.code_http_tx, 'null') AS code_http,
       {floor_s('h.date_down')} AS date_down, {floor_s('h.date_up')} AS date_up,
       p.ondemand_session_id,
       CASE WHEN h.ondemand_session_id IS NOT NULL THEN 'SRM Disconnected From USRM'
            ELSE 'Not Enough Bandwidth' END AS bw_real_error
FROM p LEFT JOIN hits h ON h.ondemand_session_id = p.ondemand_session_id
"""

REPLY_REQUEST_ASOF_SQL = f"""
WITH x AS (SELECT row_number() OVER () AS xid, date AS reply_date, ondemand_session_id, code AS reply_code,
                  {sec('date', 'local')} AS xs FROM usrm_tx),
r AS (SELECT date AS request_date, ondemand_session_id, mode AS request_mode, cseq AS request_cseq,
             {sec('date', 'local')} AS rs, {ts('date')} AS rt FROM usrm_rx WHERE {ts('date')} IS NOT NULL),
c AS (SELECT x.xid, r.* FROM x JOIN r ON x.ondemand_session_id = r.ondemand_session_id
      AND x.xs - r.rs >= -1 AND x.xs - r.rs < 10),
best AS (SELECT xid, max(rt) AS rt FROM c GROUP BY xid),
win AS (SELECT c.* FROM c JOIN best b ON b.xid = c.xid AND b.rt = c.rt)
SELECT x.reply_date, x.ondemand_session_id, x.reply_code, w.request_date, w.request_mode, w.request_cseq
FROM x LEFT JOIN win w ON w.xid = x.xid
"""
