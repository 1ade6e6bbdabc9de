"""Reference SQL (DuckDB) for the on-demand reports, written as plain joins, EXISTS and GROUP BY.

``D`` is the anchor day: the first parsed day of the report's driving logs.
"""

from playlog.plans.normalize_sql import (CATCHUP_LOOKUP_FIELDS_SQL, CATCHUP_START_FIELDS_SQL,
                                         PLAYER_SETUP_FIELDS_SQL, TUNING_FIELDS_SQL, VOD_SETUP_FIELDS_SQL,
                                         category_sql)
from playlog.plans.sqltext import bitrate, day, floor_s, gateway, local, sec, ts

_FMT = "'%Y-%m-%d %H:%M:%S'"


def first_day(*tables: str) -> str:
    parts = " UNION ALL ".join(f"SELECT {day('date')} AS d FROM {t}" for t in tables)
    return f"(SELECT min(d) FROM ({parts}))"


def _text(expr: str) -> str:
    return f"strftime({expr}, {_FMT})"


def _pub(col: str) -> str:
    return f"(CASE WHEN contains({col}, 'PUB') THEN 'true' ELSE 'false' END)"


def _failed(col: str = "code_http") -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {col} <> '200 OK')"


def granted(d: str | None) -> str:
    where = "" if d is None else f"WHERE {day('date')} = {d}"
    return f"""
SELECT rx.date AS date_rx, g.date AS date_2v, g.ondemand_session_id AS ondemand_session_id_2v,
       g.code_http AS code_http_2v, rx.bitrate AS bitrate_rx, {gateway('rx.service_group')} AS rfgw_id,
       rx.service_group AS service_group_rx, tx.ip_rfgw AS ip_rfgw_tx, tx.port_rfgw AS port_rfgw_tx,
       rx.mode AS mode_rx
FROM (SELECT * FROM resource_grant {where}) g
LEFT JOIN usrm_rx rx ON rx.ondemand_session_id = g.ondemand_session_id AND rx.bitrate IS NOT NULL
LEFT JOIN usrm_tx tx ON rx.ondemand_session_id = tx.ondemand_session_id
     AND tx.code <> 'teardown_or_ok' AND tx.code <> 'error'
"""


def players(d: str | None) -> str:
    where = "" if d is None else f"WHERE {day('date')} = {d}"
    return f"SELECT * FROM ({PLAYER_SETUP_FIELDS_SQL}) {where}"


def setup_match(d: str | None, bounded: bool = True) -> str:
    band = (f"AND {sec('p.date', 'local')} - {sec('s.date', 'local')} >= -1 "
            f"AND {sec('p.date', 'local')} - {sec('s.date', 'local')} < 9") if bounded else \
        f"AND {sec('s.date', 'local')} <= {sec('p.date', 'local')}"
    return f"""
WITH c AS (
  SELECT p.client_id, p.streamer, p.cseq, p.content_name, p.carteId, p.date AS date_3aus, s.date AS sdate,
         epoch_us({ts('s.date')}) AS sus
  FROM ({players(d)}) p JOIN ({VOD_SETUP_FIELDS_SQL}) s
    ON s.content_name = p.content_name AND s.carteId = p.carteId {band}),
w AS (SELECT *, max(sus) OVER (PARTITION BY client_id, streamer, cseq, content_name, carteId, date_3aus) AS mu FROM c)
SELECT max(sdate) AS date_1vus, 'vod' AS content_type, date_3aus, cseq, client_id, streamer, content_name, carteId
FROM w WHERE sus = mu GROUP BY date_3aus, cseq, client_id, streamer, content_name, carteId
"""


def reservation_match(d: str | None, bounded: bool = True) -> str:
    ps = sec('p.date', 'utc')
    rs = sec('r.date_rx', 'local')
    band = f"AND {ps} - {rs} >= -1 AND {ps} - {rs} < 9" if bounded else f"AND {rs} <= {ps}"
    keys = "date_3aus, client_id, cseq, content_name, ip_rfgw, port_rfgw, bitrate_rx, rfgw_id, service_group_rx, mode_rx"
    return f"""
WITH c AS (
  SELECT p.date AS date_3aus, p.client_id, p.cseq, p.content_name, p.ip_rfgw, p.port_rfgw,
         r.bitrate_rx, r.rfgw_id, r.service_group_rx, r.mode_rx, r.date_rx, epoch_us({ts('r.date_rx')}) AS rus
  FROM ({players(d)}) p JOIN ({granted(d)}) r
    ON r.ip_rfgw_tx = p.ip_rfgw AND r.port_rfgw_tx = p.port_rfgw AND {ts('r.date_rx')} IS NOT NULL {band}),
w AS (SELECT *, max(rus) OVER (PARTITION BY {keys}) AS mu FROM c)
SELECT {'max(date_rx)' if bounded else 'CAST(NULL AS VARCHAR)'} AS date_common, date_3aus, client_id, cseq,
       ip_rfgw, port_rfgw, content_name, bitrate_rx, rfgw_id, service_group_rx, mode_rx
FROM w WHERE rus = mu GROUP BY {keys}
"""


def _vod_chain(d: str | None, bounded: bool) -> str:
    band = (f"AND {sec('p.date', 'local')} - {sec('a.date', 'local')} > -300 "
            f"AND {sec('p.date', 'local')} - {sec('a.date', 'local')} < 300") if bounded else ""
    return f"""
SELECT p.*, a.client_id AS a_client_id, a.session_id AS a_session_id, e.date AS e_date,
       m.date_1vus, m.content_type AS m_content_type, r.bitrate_rx AS r_bitrate, r.rfgw_id AS r_rfgw_id,
       r.service_group_rx AS r_service_group, r.mode_rx AS r_mode
FROM ({players(d)}) p
LEFT JOIN session_assign a ON a.cseq = p.cseq {band}
LEFT JOIN (SELECT session_id FROM tuning GROUP BY session_id, tsid, svcid, content_type) t ON t.session_id = a.session_id
LEFT JOIN vod_start v ON v.session_id = a.session_id
LEFT JOIN session_end e ON e.session_id = a.session_id
JOIN ({setup_match(d, bounded)}) m ON m.content_name = p.content_name AND m.client_id = p.client_id
     AND m.cseq = p.cseq AND m.date_3aus = p.date
JOIN ({reservation_match(d, bounded)}) r ON r.ip_rfgw = p.ip_rfgw AND r.port_rfgw = p.port_rfgw AND r.date_3aus = p.date
"""


def vod_sessions(d: str) -> str:
    return f"""
SELECT {floor_s(local('c.date_1vus', 'utc'))} AS date, CAST(NULL AS VARCHAR) AS date_start_video,
       c.m_content_type AS content_type, c.content_name, {_pub('c.content_name')} AS is_pub, c.streamer,
       {bitrate('c.r_bitrate')} AS bitrate_rx, c.r_rfgw_id AS rfgw_id, c.r_service_group AS service_group,
       c.port_rfgw, c.ip_rfgw, c.a_client_id AS client_id, c.carteId, {_text(local('c.e_date', 'utc'))} AS date_end,
       c.a_session_id AS sessionId, c.r_mode AS mode_rx, '200 OK' AS code_http,
       CAST(NULL AS VARCHAR) AS x_srm_error_message, CAST(NULL AS VARCHAR) AS ondemand_session_id
FROM ({_vod_chain(d, True)}) c
"""


def _catchup_chain(d: str | None) -> str:
    where = "" if d is None else f"WHERE {day('date')} = {d}"
    return f"""
SELECT g.date AS g_date, g.ondemand_session_id AS gid, rx.date AS r_date, rx.bitrate AS r_bitrate,
       rx.service_group AS r_service_group, rx.ip_rfgw AS r_ip, rx.port_rfgw AS r_port, rx.mode AS r_mode,
       ends.date_end AS end_date, cs.date AS c_date, cs.content_name AS c_content_name,
       cs.client_id AS c_client_id, cs.carteId AS c_carteId
FROM (SELECT * FROM resource_grant {where}) g
LEFT JOIN usrm_rx rx ON rx.ondemand_session_id = g.ondemand_session_id AND rx.bitrate IS NOT NULL
LEFT JOIN usrm_tx tx ON rx.ondemand_session_id = tx.ondemand_session_id
     AND tx.code <> 'teardown_or_ok' AND tx.code <> 'error'
JOIN (SELECT ondemand_session_id, min(date) AS date_end FROM catchup_http WHERE method = 'DELETE'
      GROUP BY ondemand_session_id) ends ON ends.ondemand_session_id = rx.ondemand_session_id
LEFT JOIN ({CATCHUP_START_FIELDS_SQL}) cs ON cs.control_session = g.ondemand_session_id
"""


def catchup_sessions(d: str) -> str:
    return f"""
SELECT {floor_s(ts('c.r_date'))} AS date, {_text(local('c.c_date', 'utc'))} AS date_start_video,
       'catchup' AS content_type, c.c_content_name AS content_name, {_pub('c.c_content_name')} AS is_pub,
       CAST(NULL AS VARCHAR) AS streamer, {bitrate('c.r_bitrate')} AS bitrate_rx,
       {gateway('c.r_service_group')} AS rfgw_id, c.r_service_group AS service_group, c.r_port AS port_rfgw,
       c.r_ip AS ip_rfgw, c.c_client_id AS client_id, c.c_carteId AS carteId,
       {_text(local('c.end_date', 'utc'))} AS date_end, CAST(NULL AS VARCHAR) AS sessionId, c.r_mode AS mode_rx,
       '200 OK' AS code_http, CAST(NULL AS VARCHAR) AS x_srm_error_message, c.gid AS ondemand_session_id
FROM ({_catchup_chain(d)}) c
"""


def lookup_errors(d: str) -> str:
    return f"""
SELECT {floor_s(local('date', 'utc'))} AS date, 'catchup' AS content_type, content_name,
       {_pub('content_name')} AS is_pub, carteId, code_http
FROM ({CATCHUP_LOOKUP_FIELDS_SQL}) WHERE {day('date')} = {d} AND {_failed()}
"""


def post_errors(d: str) -> str:
    return f"""
SELECT {floor_s(local('date', 'utc'))} AS date, code_http, 'catchup' AS content_type, 'false' AS is_pub
FROM catchup_http WHERE method = 'POST' AND {day('date')} = {d} AND {_failed()}
"""


def _typed_errors(d: str | None) -> str:
    where = "" if d is None else f"AND {day('date')} = {d}"
    return f"""
SELECT DISTINCT t.date, t.code_http, t.x_srm_error_message, t.carteId, t.content_name,
  CASE WHEN contains(substr(t.content_name, 2), 'controlSession') THEN 'catchup'
       WHEN EXISTS (SELECT 1 FROM ({VOD_SETUP_FIELDS_SQL}) s WHERE s.content_name = t.content_name
                    AND s.carteId = t.carteId AND {sec('s.date', 'local')} <= {sec('t.date', 'local')}) THEN 'vod'
  END AS content_type
FROM ({TUNING_FIELDS_SQL}) t WHERE t.error = 'true' AND regexp_matches(t.content_name, '^[A-Z]') {where}
"""


def tuning_errors(d: str) -> str:
    return f"""
SELECT {floor_s(local('date', 'utc'))} AS date, content_type, content_name, 'false' AS is_pub, carteId,
       code_http, x_srm_error_message
FROM ({_typed_errors(d)})
"""


_FACT = ["date", "date_start_video", "content_type", "content_name", "is_pub", "streamer", "bitrate_rx",
         "rfgw_id", "service_group", "port_rfgw", "ip_rfgw", "client_id", "carteId", "date_end", "sessionId",
         "mode_rx", "code_http", "x_srm_error_message", "ondemand_session_id"]


def _padded(sql: str, have: list[str]) -> str:
    cols = []
    for c in _FACT:
        if c in have:
            cols.append(c)
        elif c == "bitrate_rx":
            cols.append("CAST(NULL AS BIGINT) AS bitrate_rx")
        else:
            cols.append(f"CAST(NULL AS VARCHAR) AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({sql})"


def error_facts(d: str) -> str:
    return " UNION ALL ".join([
        _padded(lookup_errors(d), ["date", "content_type", "content_name", "is_pub", "carteId", "code_http"]),
        _padded(post_errors(d), ["date", "code_http", "content_type", "is_pub"]),
        _padded(tuning_errors(d), ["date", "content_type", "content_name", "is_pub", "carteId", "code_http",
                                   "x_srm_error_message"]),
    ])


def daily_report(d: str) -> str:
    facts = f"{vod_sessions(d)} UNION ALL {catchup_sessions(d)} UNION ALL {error_facts(d)}"
    cols = ", ".join("date" if c == "date" else ("coalesce(bitrate_rx, 0) AS bitrate_rx" if c == "bitrate_rx"
                                                 else f"coalesce({c}, 'null') AS {c}") for c in _FACT)
    return f"SELECT {cols}, {category_sql('x_srm_error_message')} AS error_category FROM ({facts})"


_RAW = [c for c in _FACT if c not in ("is_pub", "rfgw_id")]


def _raw_padded(sql: str, have: list[str]) -> str:
    return "SELECT " + ", ".join(c if c in have else f"CAST(NULL AS VARCHAR) AS {c}" for c in _RAW) + f" FROM ({sql})"


_REPORT_DAY = first_day("resource_grant", "player_setup", "tuning", "catchup_http")

GRANTED_RESERVATIONS_SQL = granted(first_day("resource_grant"))

TUNING_SPANS_SQL = """
SELECT session_id AS sessionId_4v, tsid AS tsid_4v, svcid AS svcid_4v, content_type AS content_type_4v,
       min(date) AS date_min_4v, max(date) AS date_max_4v
FROM tuning GROUP BY session_id, tsid, svcid, content_type
"""

FIRST_CATCHUP_END_SQL = """
SELECT ondemand_session_id, min(date) AS date_end, 'catchup' AS content_type
FROM catchup_http WHERE method = 'DELETE' GROUP BY ondemand_session_id
"""

JOIN_FANOUT_AUDIT_SQL = f"""
SELECT ondemand_session_id_2v, count(ondemand_session_id_2v) AS number
FROM ({granted(None)}) GROUP BY ondemand_session_id_2v
"""

PLAYER_SETUP_MATCH_SQL = setup_match(first_day("player_setup"))

PLAYER_RESERVATION_MATCH_SQL = reservation_match(first_day("player_setup"))

VOD_SESSIONS_SQL = vod_sessions(first_day("player_setup"))

CATCHUP_SESSIONS_SQL = catchup_sessions(first_day("resource_grant"))

CATCHUP_LOOKUP_ERRORS_SQL = lookup_errors(first_day("catchup_http"))

CATCHUP_POST_ERRORS_SQL = post_errors(first_day("catchup_http"))

TUNING_ERRORS_SQL = tuning_errors(first_day("tuning"))

SESSION_ERROR_FACTS_SQL = error_facts(first_day("tuning", "catchup_http"))

ONDEMAND_DAILY_REPORT_SQL = daily_report(_REPORT_DAY)

PROVIDER_BANDWIDTH_REPORT_SQL = f"""
SELECT date, date_end, content_type, content_name, bitrate_rx FROM ({ONDEMAND_DAILY_REPORT_SQL})
WHERE contains(content_name, 'COD')
"""

CATCHUP_REPORT_SQL = " UNION ALL ".join([
    _raw_padded(f"""SELECT c.r_date AS date, c.c_date AS date_start_video, 'catchup' AS content_type,
       c.c_content_name AS content_name, c.r_bitrate AS bitrate_rx, c.r_service_group AS service_group,
       c.r_port AS port_rfgw, c.r_ip AS ip_rfgw, c.c_client_id AS client_id, c.c_carteId AS carteId,
       c.end_date AS date_end, c.r_mode AS mode_rx, '200 OK' AS code_http, c.gid AS ondemand_session_id
       FROM ({_catchup_chain(None)}) c""",
                ["date", "date_start_video", "content_type", "content_name", "bitrate_rx", "service_group",
                 "port_rfgw", "ip_rfgw", "client_id", "carteId", "date_end", "mode_rx", "code_http",
                 "ondemand_session_id"]),
    _raw_padded(f"SELECT date, content_type, content_name, carteId, code_http FROM ({CATCHUP_LOOKUP_FIELDS_SQL}) "
                f"WHERE {_failed()}", ["date", "content_type", "content_name", "carteId", "code_http"]),
    _raw_padded(f"SELECT date, 'catchup' AS content_type, code_http FROM catchup_http "
                f"WHERE method = 'POST' AND {_failed()}", ["date", "content_type", "code_http"]),
])

VOD_REPORT_SQL = " UNION ALL ".join([
    _raw_padded(_typed_errors(None), ["date", "code_http", "x_srm_error_message", "carteId", "content_name",
                                      "content_type"]),
    _raw_padded(f"""SELECT c.date_1vus AS date, c.m_content_type AS content_type, c.content_name, c.streamer,
       c.r_bitrate AS bitrate_rx, c.r_service_group AS service_group, c.port_rfgw, c.ip_rfgw,
       c.a_client_id AS client_id, c.carteId, c.e_date AS date_end, c.a_session_id AS sessionId,
       c.r_mode AS mode_rx, '200 OK' AS code_http FROM ({_vod_chain(None, False)}) c""",
                ["date", "content_type", "content_name", "streamer", "bitrate_rx", "service_group", "port_rfgw",
                 "ip_rfgw", "client_id", "carteId", "date_end", "sessionId", "mode_rx", "code_http"]),
])

VOD_PROBE_REPORT_SQL = f"""
SELECT p.date AS date_normal, {sec('p.date', 'local')} AS date_3av, p.streamer AS streamer_3av,
       coalesce(a.cseq, 'null') AS cseq, coalesce(a.date, '2016-07-07 00:00:24.000000') AS date_3v, p.url AS url_3av
FROM player_setup p LEFT JOIN session_assign a ON a.cseq = p.cseq
WHERE {day('p.date')} = {first_day('player_setup')}
"""

_SPANS = "SELECT session_id FROM tuning GROUP BY session_id, tsid, svcid, content_type"
_TUNED = f"SELECT a.session_id FROM session_assign a LEFT JOIN ({_SPANS}) t ON t.session_id = a.session_id"
_STARTED = f"SELECT c.session_id FROM ({_TUNED}) c LEFT JOIN vod_start v ON v.session_id = c.session_id"
_ENDED = f"SELECT c.session_id FROM ({_STARTED}) c LEFT JOIN session_end e ON e.session_id = c.session_id"
SESSION_JOIN_FANOUT_SQL = " UNION ALL ".join(
    f"SELECT '{chain}' AS chain, session_id, count(session_id) AS number FROM ({rows}) GROUP BY session_id"
    for chain, rows in (("tuning", _TUNED), ("start", _STARTED), ("end", _ENDED)))
