"""Reference SQL (DuckDB) for the capacity reports, as brute-force joins over every instant."""

from playlog.plans.bandwidth_sql import OUTAGES, REFUSALS
from playlog.plans.sqltext import bitrate, gateway, ts

RESERVATION_LIFETIMES_SQL = f"""
WITH req AS (
  SELECT ondemand_session_id AS sid, {ts('date')} AS t, mode, service_group, {bitrate('bitrate')} AS b
  FROM usrm_rx WHERE mode IN ('unicast', 'multicast') AND ondemand_session_id IS NOT NULL AND {ts('date')} IS NOT NULL),
g AS (SELECT DISTINCT ondemand_session_id AS sid FROM usrm_tx WHERE code = 'reservation' AND ondemand_session_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY t, service_group ASC NULLS LAST, b DESC, mode) AS rn
      FROM req WHERE sid IN (SELECT sid FROM g)),
s AS (SELECT * FROM f WHERE rn = 1),
e AS (SELECT s.sid, min({ts('d.date')}) AS en FROM s JOIN usrm_rx d
        ON d.ondemand_session_id = s.sid AND d.mode = 'teardown' AND {ts('d.date')} >= s.t GROUP BY s.sid)
SELECT s.sid AS ondemand_session_id, s.mode, s.service_group, {gateway('s.service_group')} AS rfgw_id,
       s.b AS bitrate_long, s.t AS start, e.en AS "end", epoch_us(e.en) // 1000000 - epoch_us(s.t) // 1000000 AS duration_s
FROM s LEFT JOIN e ON e.sid = s.sid
"""

SERVICE_GROUP_BANDWIDTH_IN_USE_SQL = f"""
WITH res AS ({RESERVATION_LIFETIMES_SQL}),
m AS (SELECT DISTINCT service_group, date_trunc('minute', {ts('date')}) AS minute,
             date_trunc('minute', {ts('date')}) + INTERVAL 1 MINUTE AS t
      FROM usrm_rx WHERE service_group IS NOT NULL AND {ts('date')} IS NOT NULL)
SELECT m.service_group, m.minute, count(r.ondemand_session_id) AS active, coalesce(sum(r.bitrate_long), 0) AS in_use_bps
FROM m LEFT JOIN res r ON r.service_group = m.service_group AND r.start <= m.t
     AND (r."end" IS NULL OR m.t < r."end")
GROUP BY m.service_group, m.minute
"""

REFUSAL_CONGESTION_CHECK_SQL = f"""
WITH res AS ({RESERVATION_LIFETIMES_SQL}),
q AS (SELECT row_number() OVER () AS qid, * FROM ({REFUSALS}))
SELECT q.date_rx, q.ondemand_session_id, q.service_group, {bitrate('q.bitrate_rx')} AS requested_bps,
       count(r.ondemand_session_id) AS active, coalesce(sum(r.bitrate_long), 0) AS in_use_bps
FROM q LEFT JOIN res r ON r.service_group = q.service_group AND {ts('q.date_rx')} IS NOT NULL
     AND r.start <= {ts('q.date_rx')} AND (r."end" IS NULL OR {ts('q.date_rx')} < r."end")
     AND r.ondemand_session_id <> q.ondemand_session_id
GROUP BY q.qid, q.date_rx, q.ondemand_session_id, q.service_group, q.bitrate_rx
"""

PEAK_CONCURRENCY_PER_GATEWAY_SQL = f"""
WITH res AS (SELECT * FROM ({RESERVATION_LIFETIMES_SQL}) WHERE rfgw_id IS NOT NULL),
days AS (SELECT DISTINCT CAST({ts('date')} AS DATE) AS d FROM usrm_rx WHERE {ts('date')} IS NOT NULL),
g AS (SELECT rfgw_id, min(CAST(start AS DATE)) AS fd FROM res GROUP BY rfgw_id),
inst AS (SELECT rfgw_id, start AS t FROM res
         UNION SELECT rfgw_id, "end" FROM res WHERE "end" IS NOT NULL
         UNION SELECT g.rfgw_id, CAST(days.d AS TIMESTAMP) FROM g JOIN days ON days.d >= g.fd),
lv AS (SELECT i.rfgw_id, i.t, count(r.ondemand_session_id) AS a, coalesce(sum(r.bitrate_long), 0) AS b
       FROM inst i LEFT JOIN res r ON r.rfgw_id = i.rfgw_id AND r.start <= i.t AND (r."end" IS NULL OR i.t < r."end")
       GROUP BY i.rfgw_id, i.t)
SELECT rfgw_id, CAST(t AS DATE) AS day, max(a) AS peak_active, max(b) AS peak_bps FROM lv
GROUP BY 1, 2 HAVING max(a) >= 1
"""

# An interval opens an episode unless an earlier one of its gateway reaches to
# within 60 s of its start; episodes are numbered by the openings before them.
OUTAGE_EPISODES_SQL = f"""
WITH o AS (SELECT row_number() OVER (ORDER BY rfgw_id, date_down, date_up) AS id, * FROM ({OUTAGES})),
s AS (SELECT o.*, CASE WHEN EXISTS (SELECT 1 FROM o p WHERE p.rfgw_id = o.rfgw_id AND p.id < o.id
                                   AND p.date_up >= o.date_down - INTERVAL 60 SECOND) THEN 0 ELSE 1 END AS opens FROM o),
n AS (SELECT *, sum(opens) OVER (PARTITION BY rfgw_id ORDER BY id) AS ep FROM s)
SELECT rfgw_id, min(date_down) AS start, max(date_up) AS "end", count(*) AS intervals FROM n GROUP BY rfgw_id, ep
"""

REFUSAL_RATE_WINDOWS_SQL = f"""
WITH req AS (SELECT {gateway('service_group')} AS g, time_bucket(INTERVAL 5 MINUTE, {ts('date')}) AS w, 0 AS k
             FROM usrm_rx WHERE mode = 'unicast' AND {ts('date')} IS NOT NULL),
ref AS (SELECT rfgw_id AS g, time_bucket(INTERVAL 5 MINUTE, {ts('date_rx')}) AS w, 1 AS k
        FROM ({REFUSALS}) WHERE {ts('date_rx')} IS NOT NULL)
SELECT g AS rfgw_id, w AS window_start, count(*) FILTER (WHERE k = 0) AS requests,
       count(*) FILTER (WHERE k = 1) AS refusals
FROM (SELECT * FROM req UNION ALL SELECT * FROM ref) WHERE g IS NOT NULL GROUP BY 1, 2
"""

OUTAGE_IMPACT_REPORT_SQL = f"""
WITH e AS ({OUTAGE_EPISODES_SQL}), r AS ({RESERVATION_LIFETIMES_SQL}), q AS ({REFUSALS})
SELECT e.rfgw_id, e.start, e."end",
       (SELECT count(*) FROM r WHERE r.rfgw_id = e.rfgw_id AND r.start <= e.start
                                 AND (r."end" IS NULL OR r."end" > e.start)) AS active_at_start,
       (SELECT coalesce(sum(r.bitrate_long), 0) FROM r WHERE r.rfgw_id = e.rfgw_id AND r.start <= e.start
                                 AND (r."end" IS NULL OR r."end" > e.start)) AS bps_at_start,
       (SELECT count(*) FROM r WHERE r.rfgw_id = e.rfgw_id AND r.start <= e.start
                                 AND r."end" > e.start AND r."end" < e."end") AS cut_off,
       (SELECT count(DISTINCT q.ondemand_session_id) FROM q WHERE q.rfgw_id = e.rfgw_id AND e.start <= {ts('q.date_rx')}
                                 AND {ts('q.date_rx')} < e."end") AS refused_sessions
FROM e
"""
