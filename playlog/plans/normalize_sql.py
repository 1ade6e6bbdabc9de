"""Reference SQL (DuckDB) for the normalisation jobs."""

from playlog.plans.sqltext import bitrate, floor_s, gateway, local, ms, sec, ts

# The part of a lookup URL after its fixed path: <asset>/<nit>.<card>.
_LOOKED_UP = "split_part(url, '/srm/NC_SAGEM/vsLookup/', 2)"
_LOOKUP_CLIENT = f"substr({_LOOKED_UP}, strpos({_LOOKED_UP}, '/') + 1)"
_HAS_CLIENT = f"(strpos({_LOOKED_UP}, '/') > 1 AND regexp_matches({_LOOKUP_CLIENT}, '^[0-9]+[.]'))"


def card_of(client: str) -> str:
    """Text of a client id in front of its first dot, or all of it."""
    return f"CASE WHEN strpos({client}, '.') > 1 THEN split_part({client}, '.', 1) ELSE {client} END"


def third_part(client: str) -> str:
    """What follows the second dot of a client id that begins with two numbers, or NULL."""
    return (f"CASE WHEN regexp_matches({client}, '^[0-9]+[.][0-9]+[.]') "
            f"THEN array_to_string(string_split({client}, '.')[3:], '.') END")


def asset(path: str) -> str:
    return f"split_part({path}, '?definition', 1)"


CATCHUP_LOOKUP_FIELDS_SQL = f"""
SELECT date, method, url, client_ip, code_http, ott_component,
       CASE WHEN url IS NULL THEN NULL WHEN contains({_LOOKED_UP}, '/') THEN split_part({_LOOKED_UP}, '/', 1)
            ELSE '' END AS content_name,
       CASE WHEN {_HAS_CLIENT} THEN split_part({_LOOKUP_CLIENT}, '.', 1) END AS nit,
       CASE WHEN {_HAS_CLIENT} THEN substr({_LOOKUP_CLIENT}, strpos({_LOOKUP_CLIENT}, '.') + 1) END AS carteId,
       'catchup' AS content_type
FROM catchup_http WHERE method = 'GET'
"""

VOD_SETUP_FIELDS_SQL = f"""
SELECT date, url, client_id_reverse, ott_component, {third_part('client_id_reverse')} AS carteId,
       {asset("split_part(url, 'rtsp://localhost:8184/', 2)")} AS content_name, 'vod' AS content_type
FROM vod_setup
"""

PLAYER_SETUP_FIELDS_SQL = f"""
SELECT date, url, client_id, ip_rfgw, port_rfgw, streamer, cseq,
       CASE WHEN strpos(url, 'AssetId=') > 1 THEN substr(url, strpos(url, 'AssetId=') + 8) END AS content_name,
       {card_of('client_id')} AS carteId
FROM player_setup
"""

CATCHUP_START_FIELDS_SQL = f"""
SELECT date, vip, content_name, control_session, session_type, client_id, content_type, ott_component,
       {card_of('client_id')} AS carteId
FROM catchup_start
"""

# Path of an rtsp://<host>/<path> URL.
_PATH = "array_to_string(string_split(split_part(url, 'rtsp://', 2), '/')[2:], '/')"

TUNING_FIELDS_SQL = f"""
SELECT date, code_http, cseq, session_id, url, client_id, x_srm_error_message, error, content_type,
       coalesce(CASE WHEN starts_with({_PATH}, '?SDV=') THEN substr({_PATH}, 6) ELSE {asset(_PATH)} END, '') AS content_name,
       CASE WHEN x_srm_error_message IS NULL THEN ''
            WHEN x_srm_error_message = 'Missing client information' THEN 'unknown'
            WHEN url IS NULL OR client_id IS NULL THEN NULL
            WHEN contains(url, 'rtsp://localhost:8184') THEN coalesce({third_part('client_id')}, '')
            WHEN contains(client_id, '.') THEN split_part(client_id, '.', 1) ELSE '' END AS carteId
FROM tuning
"""

# The 24 rules in priority order, as (substring, label).
_RULES = [
    ("Associated account i", "Associated account i"),
    ("MasterSession not found for UUID", "MasterSession not fo"),
    ("Asset definition or", "Asset definition or"),
    ("All configured strea", "All configured strea"),
    ("All Servers in the s", "All Servers in the s"),
    ("All suitable ERMs ar", "All suitable ERMs ar"),
    ("Could not contact an", "Could not contact an"),
    ("Endpoint: Device Erm", "Endpoint: Device Erm"),
    ("Endpoint: Device Scs", "Endpoint: Device Scs"),
    ("Invalid transport he", "Invalid transport he"),
    ("MongoDB error: Excep", "MongoDB error: Excep"),
    ("MongoDB error: Prema", "MongoDB error: Prema"),
    ("MongoDB error: Timeo", "MongoDB error: Timeo"),
    ("No endpoint found fo", "No endpoint found fo"),
    ("No service group wit", "No service group wit"),
    ("No STB exists with t", "No STB exists with t"),
    ("Not Enough Bandwidth", "Not Enough Bandwidth"),
    ("Not Found", "Not Found"),
    ("Session does not exi", "Session does not exi"),
    ("SRM overloaded - ple", "SRM overloaded - ple"),
    ("STB associated with", "STB associated with"),
    ("Too many active requ", "Too many active requ"),
    ("Unexpected RuntimeEx", "Unexpected RuntimeEx"),
    ("Unknown Error Descri", "Unknown Error Descri"),
]


def category_sql(col: str) -> str:
    whens = " ".join(f"WHEN contains({col}, '{n}') THEN '{label}'" for n, label in _RULES)
    return (f"(CASE WHEN {col} IS NULL THEN 'null' "
            f"WHEN contains({col}, chr(10)) OR contains({col}, chr(13)) THEN 'Other' {whens} ELSE 'Other' END)")


ERROR_CATEGORIES_SQL = f"""
SELECT date, x_srm_error_message, {category_sql('x_srm_error_message')} AS error_category FROM tuning
"""

CLOCK_ALIGNMENT_SQL = f"""
SELECT 'tuning' AS source, date AS raw_date, {local('date', 'utc')} AS local_time,
       {sec('date', 'utc')} AS epoch_s, {ms('date', 'utc')} AS epoch_ms FROM tuning
UNION ALL
SELECT 'usrm_rx', date, {local('date', 'local')}, {sec('date', 'local')}, {ms('date', 'local')} FROM usrm_rx
"""

ADVERT_FLAGS_SQL = """
SELECT date, control_session, content_name,
       CASE WHEN contains(content_name, 'PUB') THEN 'true' ELSE 'false' END AS is_pub
FROM catchup_start
"""

DASHBOARD_NULL_FILL_SQL = f"""
SELECT {floor_s(ts('date'))} AS date, coalesce(bitrate, 'null') AS bitrate,
       coalesce(service_group, 'null') AS service_group, coalesce(ondemand_session_id, 'null') AS ondemand_session_id,
       coalesce(mode, 'null') AS mode, coalesce(ip_rfgw, 'null') AS ip_rfgw, coalesce(port_rfgw, 'null') AS port_rfgw,
       coalesce({gateway('service_group')}, 'null') AS rfgw_id, {bitrate('bitrate')} AS bitrate_long
FROM usrm_rx
"""

_RX_COLS = ["date", "url", "bitrate", "ip_srm", "service_group", "ondemand_session_id", "cseq", "mode",
            "session", "ip_rfgw", "port_rfgw", "ott_component"]

LOG_DAY_SCAN_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', '\"\"') THEN NULL ELSE {c} END AS {c}" for c in _RX_COLS) + f"""
FROM usrm_rx
WHERE try_cast(replace(substr(date, 1, 10), '/', '-') AS DATE) IS NOT NULL
  AND regexp_full_match(replace(substr(date, 1, 10), '/', '-'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
"""
