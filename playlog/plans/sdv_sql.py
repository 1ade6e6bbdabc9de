"""Reference SQL (DuckDB) for the switched-video, partner and subscriber reports."""

from playlog.plans.normalize_sql import (CATCHUP_LOOKUP_FIELDS_SQL, CATCHUP_START_FIELDS_SQL, PLAYER_SETUP_FIELDS_SQL,
                                         TUNING_FIELDS_SQL, VOD_SETUP_FIELDS_SQL, category_sql)
from playlog.plans.sqltext import day, floor_s, local, ms, sec, ts

_CLIENT = "'(.+?)\\.([0-9]+)([0-9]{3})([0-9]{2})'"


def _part(n: int) -> str:
    return f"CASE WHEN regexp_matches(client_id, {_CLIENT}) THEN regexp_extract(client_id, {_CLIENT}, {n}) ELSE client_id END"


SDV_TUNE_FIELDS_SQL = f"""
SELECT *, {_part(1)} AS carte_id, {_part(2)} AS nit_id, {_part(3)} AS service_group_id FROM sdv_tune
"""

SDV_RESERVATIONS_SQL = """
SELECT r.date AS date_rx, x.date AS date_tx, e.date AS date_endrx, r.ondemand_session_id AS ondemand_session_id_rx,
       r.bitrate AS bitrate_rx, r.service_group AS service_group_rx, r.ip_rfgw AS ip_rfgw_rx, r.port_rfgw AS port_rfgw_rx,
       x.session AS session_tx, x.qam_id AS qam_id_tx, x.qam_destination AS qam_destination_tx, c.channelnumber
FROM usrm_rx r
JOIN usrm_tx x ON x.ondemand_session_id = r.ondemand_session_id AND x.cseq = r.cseq AND x.code = 'reservation'
LEFT JOIN usrm_rx e ON e.ondemand_session_id = r.ondemand_session_id AND e.mode = 'teardown'
JOIN channel_config c ON c.networklocation = r.ip_rfgw || ':' || r.port_rfgw
WHERE r.mode = 'multicast'
"""

SDV_CHANNEL_TUNES_SQL = f"""
SELECT t.date AS date_channel, g.qamname, g.qamname || '.' || t.service_group_id AS service_group, t.sdv, t.carte_id, t.nit_id,
       t.service_group_id, c.name AS channel_name, c.bps
FROM ({SDV_TUNE_FIELDS_SQL}) t
JOIN service_group_config g ON g.ingestnameate = t.nit_id || '.' || t.service_group_id
JOIN channel_config c ON c.channelnumber = t.sdv
WHERE {day('t.date')} = (SELECT min({day('date')}) FROM sdv_tune)
"""

SDV_LEADERS_SQL = f"""
WITH r AS (SELECT DISTINCT date_rx, date_endrx, ondemand_session_id_rx, service_group_rx, channelnumber FROM ({SDV_RESERVATIONS_SQL})),
near AS (
  SELECT r.*, t.date_channel, t.carte_id,
         rank() OVER (PARTITION BY date_rx, date_endrx, ondemand_session_id_rx, service_group_rx, channelnumber
                      ORDER BY {ts('t.date_channel')} DESC) AS place
  FROM r JOIN ({SDV_CHANNEL_TUNES_SQL}) t ON t.service_group = r.service_group_rx AND t.sdv = r.channelnumber
   AND {ms('r.date_rx', 'local')} - {ms('t.date_channel', 'utc')} BETWEEN -1000 AND 8999)
SELECT date_rx, date_endrx, date_channel AS date_leader, service_group_rx AS service_group, channelnumber, carte_id AS carte_leader
FROM near WHERE place = 1
"""

SDV_REPORT_SQL = f"""
SELECT {floor_s(ts('l.date_rx'))}, {floor_s(ts('l.date_endrx'))}, coalesce(l.date_leader, 'null'), coalesce(t.qamname, 'null'),
       t.sdv, t.service_group, coalesce(l.carte_leader, 'null'), coalesce(t.carte_id, 'null'), coalesce(t.channel_name, 'null')
FROM ({SDV_LEADERS_SQL}) l JOIN ({SDV_CHANNEL_TUNES_SQL}) t ON t.service_group = l.service_group AND t.sdv = l.channelnumber
 AND {sec('l.date_rx', 'local')} <= {sec('t.date_channel', 'utc')} AND {sec('t.date_channel', 'utc')} < {sec('l.date_endrx', 'local')}
"""

# Every boundary of a channel's reservations in a group; a stretch between two is on air if one covers it.
CHANNEL_AIRTIME_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT service_group_rx AS g, channelnumber AS c, {ts('date_rx')} AS a, {ts('date_endrx')} AS b
           FROM ({SDV_RESERVATIONS_SQL}) WHERE service_group_rx IS NOT NULL AND channelnumber IS NOT NULL
            AND {ts('date_endrx')} > {ts('date_rx')}),
cuts AS (SELECT g, c, a AS t FROM r UNION SELECT g, c, b FROM r
         UNION SELECT g, c, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) FROM r),
steps AS (SELECT g, c, t, lead(t) OVER (PARTITION BY g, c ORDER BY t) AS u FROM cuts),
air AS (SELECT CAST(t AS DATE) AS day, c, sum(epoch_us(u) - epoch_us(t)) / 1e6 AS s, count(DISTINCT g) AS groups
        FROM steps WHERE EXISTS (SELECT 1 FROM r WHERE r.g = steps.g AND r.c = steps.c AND r.a <= steps.t AND steps.u <= r.b) GROUP BY 1, 2),
cards AS (SELECT CAST({local('date', 'utc')} AS DATE) AS day, sdv, count(DISTINCT carte_id) AS n FROM ({SDV_TUNE_FIELDS_SQL}) GROUP BY 1, 2)
SELECT air.day, air.c, air.s, air.groups, coalesce(cards.n, 0) FROM air LEFT JOIN cards ON cards.day = air.day AND cards.sdv = air.c
"""

PARTNER_LATENCY_REPORT_SQL = f"""
WITH anchored AS (SELECT * FROM partner_log WHERE {day('date')} = (SELECT min({day('date')}) FROM partner_log)),
a AS (SELECT DISTINCT date, cseq, code_http, x_srm_error_message FROM anchored WHERE kind = 'response'),
m AS (SELECT a.*, q.content_type, q.date AS asked, row_number() OVER (
        PARTITION BY a.date, a.cseq, a.code_http, a.x_srm_error_message, q.content_type ORDER BY {ts('q.date')} DESC) AS place
      FROM a JOIN anchored q ON q.kind = 'setup' AND q.cseq = a.cseq AND {sec('q.date', 'local')} <= {sec('a.date', 'local')} + 1)
SELECT {floor_s(local('asked', 'utc'))}, cseq, coalesce(content_type, 'null'), coalesce(code_http, 'null'),
       coalesce(x_srm_error_message, 'null'), ({ms('date', 'local')} - {ms('asked', 'local')}) / 1000.0, {category_sql('x_srm_error_message')}
FROM m WHERE place = 1
"""

SUBSCRIBER_TIMELINE_SQL = f"""
WITH rows AS (
  SELECT carteId, date, 'catchup_lookup' AS source, content_name, code_http, NULL AS message FROM ({CATCHUP_LOOKUP_FIELDS_SQL})
  UNION ALL SELECT carteId, date, 'catchup_start', content_name, NULL, NULL FROM ({CATCHUP_START_FIELDS_SQL})
  UNION ALL SELECT carteId, date, 'vod_setup', content_name, NULL, NULL FROM ({VOD_SETUP_FIELDS_SQL})
  UNION ALL SELECT carteId, date, 'player', content_name, NULL, NULL FROM ({PLAYER_SETUP_FIELDS_SQL})
  UNION ALL SELECT carteId, date, 'failure', content_name, code_http, x_srm_error_message FROM ({TUNING_FIELDS_SQL}) WHERE error = 'true'
  UNION ALL SELECT carte_id, date, 'channel', sdv, NULL, NULL FROM ({SDV_TUNE_FIELDS_SQL}))
SELECT carteId, row_number() OVER (PARTITION BY carteId ORDER BY {ts('date')}, source NULLS FIRST, content_name NULLS FIRST,
       code_http NULLS FIRST, message NULLS FIRST), {local('date', 'utc')}, source, content_name, code_http, message
FROM rows WHERE carteId NOT IN ('', 'unknown') AND {ts('date')} IS NOT NULL
"""
