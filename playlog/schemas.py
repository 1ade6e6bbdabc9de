"""Fixed positional schemas of every log and configuration table.

Logs are never type-inferred: every column is nullable text, in file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of each table, in file order.
LOG_COLUMNS: dict[str, list[str]] = {
    "usrm_rx": ["date", "url", "bitrate", "ip_srm", "service_group", "ondemand_session_id", "cseq",
                "mode", "session", "ip_rfgw", "port_rfgw", "ott_component"],
    "usrm_tx": ["date", "code_http", "cseq", "qam_id", "ip_rfgw", "port_rfgw", "qam_destination",
                "modulation", "ondemand_session_id", "session", "code", "ott_component"],
    "gateway_snmp": ["date", "object", "state"],
    "resource_grant": ["date", "code_http", "cseq", "ondemand_session_id", "session_usrm", "qam_id",
                       "ip_rfgw", "port_rfgw", "qam_destination", "ott_component"],
    "vod_setup": ["date", "url", "client_id_reverse", "ott_component"],
    "player_setup": ["date", "url", "client_id", "ip_rfgw", "port_rfgw", "streamer", "cseq"],
    "session_assign": ["date", "code_http", "cseq", "session_id", "client_id", "ip_rfgw", "port_rfgw",
                       "ott_component"],
    "tuning": ["date", "code_http", "cseq", "session_id", "tsid", "svcid", "url", "client_id",
               "x_srm_error_code", "x_srm_error_message", "error", "content_type", "ott_component"],
    "vod_start": ["date", "vip", "content_name", "session_id", "client_id", "content_type", "ott_component"],
    "session_end": ["date", "session_id", "ott_component"],
    "catchup_http": ["date", "method", "url", "client_ip", "code_http", "ondemand_session_id", "ott_component"],
    "catchup_start": ["date", "vip", "content_name", "control_session", "session_type", "client_id",
                      "content_type", "ott_component"],
    "sdv_tune": ["date", "vip", "sdv", "client_id", "ott_component"],
    "sdv_end": ["date", "cseq", "session_id", "ott_component"],
    "partner_setup": ["date", "url", "cseq", "content_type", "ott_component"],
    "partner_log": ["date", "kind", "url", "code_http", "cseq", "session_id", "content_type", "error",
                    "x_srm_error_message", "ott_component"],
    "partner_response": ["date", "code_http", "cseq", "session_id", "content_type", "error",
                         "x_srm_error_message", "ott_component"],
}

# Undated configuration tables of the session manager.
CONFIG_COLUMNS: dict[str, list[str]] = {
    "channel_config": ["name", "channelnumber", "bps", "definition", "networklocation"],
    "service_group_config": ["ingestnameate", "spid", "name", "ermName", "scsname", "stsdevicegroupname",
                             "status", "ngods6names", "nodegroupname", "maxbps", "defaultrfdvbnetworkid",
                             "defaultrfsympersec", "defaultrfinnerfec", "defaultrfouterfec",
                             "defaultrfmodulation", "qamname"],
}

# Logs stamped on the local wall clock; all other logs are stamped in UTC.
LOCAL_CLOCK_TABLES = frozenset({"usrm_rx", "usrm_tx", "gateway_snmp"})

# Directory of each table inside a raw CSV log tree: <root>/<directory>/<yyyy-MM-dd>/*.csv
LOG_DIRECTORIES: dict[str, str] = {
    "usrm_rx": "usrm/usrm_vermserver_rx",
    "usrm_tx": "usrm/usrm_vermserver_tx",
    "gateway_snmp": "usrm/usrm_snmp",
    "resource_grant": "srm/vod_catchup_ressource_2c_2v",
    "vod_setup": "srm/vod_setup_1v",
    "player_setup": "streamer/setupPlayer",
    "session_assign": "srm/vod_catchup_sessionId_3v_5c",
    "tuning": "srm/vod_catchup_tuning_start-session_4v_6v_6s_6c",
    "vod_start": "srm/vod_session-start_5v",
    "session_end": "srm/vod_catchup_end_7v_7c",
    "catchup_http": "srm/catchup_http",
    "catchup_start": "srm/catchup_session-start_4c",
    "sdv_tune": "srm/sdv_session-start_1s",
    "sdv_end": "srm/sdv_session-end_5s",
    "partner_setup": "srm/bytel_setup_1",
    "partner_response": "srm/bytel_response_1",
    "channel_config": "srmconfig/ChannelBandwidth_override",
    "service_group_config": "srmconfig/ServiceGroup_override",
}


def columns_of(table: str) -> list[str]:
    if table in LOG_COLUMNS:
        return LOG_COLUMNS[table]
    if table in CONFIG_COLUMNS:
        return CONFIG_COLUMNS[table]
    raise KeyError(f"unknown table {table!r}")


def schema_of(table: str) -> T.StructType:
    """All-text positional schema of a log or configuration table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns_of(table)])
