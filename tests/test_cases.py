"""Hand-worked cases on rows built here; times are on 2016-07-08, when Paris is UTC+2.

All ids, cards, URLs and messages below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.functions import fields as fx
from playlog.plans import bandwidth, ondemand, partner
from playlog.schemas import schema_of

D = "2016-07-08"


def table(spark, name, rows):
    cols = schema_of(name).fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema_of(name))


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("url,name,nit,card", [
    ("/srm/NC_SAGEM/vsLookup/CAN1.ts/30183.1000000001", "CAN1.ts", "30183", "1000000001"),
    ("/other", "", None, None),
    (None, None, None, None),
])
def test_lookup_fields(spark, url, name, nit, card):
    assert one(spark, fx.lookup_content_name, url) == name
    assert one(spark, fx.lookup_nit, url) == nit
    assert one(spark, fx.lookup_card, url) == card


def test_setup_player_and_tuning_fields(spark):
    assert one(spark, fx.setup_content_name, "rtsp://localhost:8184/NEO1.ts?definition=SD") == "NEO1.ts"
    assert one(spark, fx.setup_content_name, "rtsp://localhost:8184/NEO1.ts") == "NEO1.ts"
    assert one(spark, fx.setup_content_name, "rtsp://other:8184/NEO1.ts") == ""
    assert one(spark, fx.setup_card, "30183.201.1000000001") == "1000000001"
    assert one(spark, fx.setup_card, "nodots") is None
    assert one(spark, fx.player_content_name, "rtsp://h/p?AssetId=NEO1.ts&x=1") == "NEO1.ts&x=1"
    assert one(spark, fx.player_content_name, "rtsp://h/p") is None
    assert one(spark, fx.client_card, "abc") == "abc"
    assert one(spark, fx.client_card, "1000000001.ab12") == "1000000001"
    assert one(spark, fx.tuning_content_name, "rtsp://h:554/?SDV=42") == "42"
    assert one(spark, fx.tuning_content_name, "rtsp://h:554/CAN1.ts?controlSession=s1") == "CAN1.ts?controlSession=s1"
    assert one(spark, fx.tuning_content_name, None) == ""
    df = spark.createDataFrame([(None, "rtsp://h:554/?SDV=42", "x.y"),
                                ("Missing client information", "rtsp://h:554/CAN1.ts?controlSession=s1", "c.d"),
                                ("boom", "rtsp://localhost:8184/A.ts?definition=SD", "30183.201.1000000001"),
                                ("boom", "rtsp://h/A.ts", "1000000002.box"),
                                ("boom", "rtsp://h/A.ts", None)], "m string, u string, c string")
    got = [r.o for r in df.select(fx.tuning_card("m", "u", "c").alias("o")).collect()]
    assert got == ["", "unknown", "1000000001", "1000000002", None]


def test_sdv_client_and_gateway(spark):
    assert one(spark, fx.sdv_card, "1000000001.3018320100") == "1000000001"
    assert one(spark, fx.sdv_nit, "1000000001.3018320100") == "30183"
    assert one(spark, fx.sdv_service_group, "1000000001.3018320100") == "201"
    assert one(spark, fx.sdv_nit, "odd") == "odd"
    assert one(spark, fx.gateway_id, "GW01_U.201") == "GW01_U"
    assert one(spark, fx.gateway_id, "GW01.201") == ""
    assert one(spark, fx.gateway_id, "_U.201") == ""
    assert one(spark, fx.bitrate_value, "n/a") == 0
    assert one(spark, fx.bitrate_value, " 12") == 0
    assert one(spark, fx.bitrate_value, "-12") == -12


def _snmp(spark, states, obj="GW01_U"):
    base = dt.datetime(2016, 7, 8, 12, 0, 0)
    rows = [{"date": (base + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S.000"), "object": obj, "state": s}
            for i, s in enumerate(states)]
    return table(spark, "gateway_snmp", rows)


def test_refusals_at_outage_edges(spark):
    snmp = table(spark, "gateway_snmp", [{"date": f"{D} 12:00:00.800", "object": "GW01_U", "state": "Alarm"},
                                         {"date": f"{D} 12:05:00.000", "object": "GW01_U", "state": "OK"}])
    rx, tx = [], []
    for i, (t, mode) in enumerate([("12:00:00.100", "unicast"), ("12:04:59.999", "unicast"),
                                   ("12:05:00.000", "unicast"), ("12:01:00.000", "multicast")]):
        rx.append({"date": f"{D} {t}", "bitrate": "3750000", "service_group": "GW01_U.201",
                   "ondemand_session_id": f"s{i}", "mode": mode})
        tx.append({"date": f"{D} {t}", "ondemand_session_id": f"s{i}", "code": "error",
                   "code_http": "453 Not Enough Bandwidth"})
    rep = bandwidth.bandwidth_error_report(table(spark, "usrm_rx", rx), table(spark, "usrm_tx", tx), snmp)
    got = {r.ondemand_session_id: r.bw_real_error for r in rep.collect()}
    assert got == {"s0": bandwidth.OUTAGE_LABEL, "s1": bandwidth.OUTAGE_LABEL, "s2": bandwidth.CONGESTION_LABEL}


def test_vod_setup_band_edges(spark):
    setups = table(spark, "vod_setup", [{"date": f"{D} 10:00:00.900",
                                         "url": "rtsp://localhost:8184/NEO1.ts?definition=SD",
                                         "client_id_reverse": "30183.201.1000000001"}])
    times = ["09:59:59.000000", "10:00:08.999000", "09:59:58.999000", "10:00:09.000000"]
    players = table(spark, "player_setup", [{"date": f"{D} {t}", "url": "rtsp://s/play?AssetId=NEO1.ts",
                                             "client_id": "1000000001.box", "cseq": "1", "streamer": "s1"}
                                            for t in times])
    m = ondemand.player_setup_match(players, setups, F.lit(D).cast("date"))
    assert sorted(r.date_3aus for r in m.collect()) == [f"{D} {times[0]}", f"{D} {times[1]}"]
    assert {r.date_1vus for r in m.collect()} == {f"{D} 10:00:00.900"}


@pytest.mark.parametrize("requests,response,want", [
    (["10:00:00.100", "10:00:05.200"], "10:00:05.450", (0.25, dt.datetime(2016, 7, 8, 12, 0, 5))),
    (["10:00:11.900"], "10:00:10.100", (-1.8, dt.datetime(2016, 7, 8, 12, 0, 11))),
    (["10:00:22.000"], "10:00:20.999", None),
])
def test_partner_latency(spark, requests, response, want):
    req = spark.createDataFrame([(f"{D} {t}", "u", "3", "vod", "x") for t in requests], schema_of("partner_setup"))
    resp = spark.createDataFrame([(f"{D} {response}", "200 OK", "3", "sid", None, "false", None, "x")],
                                 schema_of("partner_response"))
    rows = partner.partner_latency_report(req, resp, F.lit(D).cast("date")).collect()
    if want is None:
        assert rows == []
    else:
        assert len(rows) == 1
        assert rows[0].time_response == pytest.approx(want[0]) and rows[0].date == want[1]


def test_partner_latency_does_not_cross_midnight(spark):
    req = spark.createDataFrame([(f"{D} 23:59:59.900", "u", "3", "vod", "x")], schema_of("partner_setup"))
    resp = spark.createDataFrame([("2016-07-09 00:00:00.100", "200 OK", "3", "s", None, "false", None, "x")],
                                 schema_of("partner_response"))
    assert partner.partner_latency_report(req, resp, F.lit(D).cast("date")).count() == 0


def _sdv_logs(spark, tunes, teardown=True):
    cfg_sg = spark.createDataFrame([tuple(["30183.201"] + [None] * 14 + ["GW01_U"])], schema_of("service_group_config"))
    cfg_ch = spark.createDataFrame([("Chan", "42", "3000000", "SD", "232.0.0.1:1234")], schema_of("channel_config"))
    rx = [{"date": f"{D} 12:00:00.500", "ondemand_session_id": "m1", "cseq": "7", "mode": "multicast",
           "service_group": "GW01_U.201", "ip_rfgw": "232.0.0.1", "port_rfgw": "1234", "bitrate": "3000000"}]
    if teardown:
        rx.append({"date": f"{D} 12:10:00.000", "ondemand_session_id": "m1", "cseq": "8", "mode": "teardown"})
    tx = [{"date": f"{D} 12:00:00.600", "ondemand_session_id": "m1", "cseq": "7", "code": "reservation"}]
    tune_rows = [(f"{D} {t}", "vip", "42", f"{card}.3018320100", "srm") for card, t in tunes]
    return {"usrm_rx": table(spark, "usrm_rx", rx), "usrm_tx": table(spark, "usrm_tx", tx),
            "sdv_tune": spark.createDataFrame(tune_rows, schema_of("sdv_tune")),
            "service_group_config": cfg_sg, "channel_config": cfg_ch}


TUNES = [("A", "09:59:58.000"), ("B", "10:00:00.200"), ("C", "10:05:00.000"), ("D", "10:10:00.000")]


def test_vod_trace_has_the_time_of_every_step(spark):
    """One play with all its steps, and decoys just outside the bands."""
    from playlog.plans.audits import vod_setup_trace
    at = lambda clock: f"{D} {clock}"
    player = {"date": at("10:00:05.000"), "url": "rtsp://h/p?AssetId=NEO1.ts", "client_id": "1000000001.box", "cseq": "7",
              "ip_rfgw": "10.0.0.1", "port_rfgw": "50"}
    setup = {"url": "rtsp://localhost:8184/NEO1.ts?definition=SD", "client_id_reverse": "30183.201.1000000001"}
    grant = {"ondemand_session_id": "s1", "cseq": "3", "ip_rfgw": "10.0.0.1", "port_rfgw": "50"}
    logs = {
        "player_setup": [player, player | {"client_id": "1000000002.box", "cseq": "9", "ip_rfgw": "10.0.0.2"}],
        "vod_setup": [setup | {"date": at(t)} for t in ("09:59:00.000", "10:00:01.000", "10:00:04.000", "10:00:06.000")],
        "usrm_rx": [{"date": at("12:00:02.000"), "ondemand_session_id": "s1", "cseq": "3", "mode": "unicast", "bitrate": "3"}],
        "usrm_tx": [grant | {"date": at("12:00:02.500"), "code": "reservation"}],
        "resource_grant": [grant | {"date": at("10:00:03.000"), "code_http": "200 OK"}],
        "session_assign": [{"date": at(t), "cseq": "7", "session_id": s} for t, s in (("10:00:06.000", "a1"), ("10:05:06.000", "a2"))],
        "tuning": [{"date": at(t), "session_id": "a1", "error": "false", "tsid": "1", "svcid": "2", "content_type": "vod"}
                   for t in ("10:00:08.000", "10:00:07.000", "10:00:09.000")],
        "vod_start": [{"date": at(t), "session_id": "a1"} for t in ("10:00:11.000", "10:00:10.000")],
        "session_end": [{"date": at(t), "session_id": "a1"} for t in ("11:00:00.000", "10:30:00.000")],
    }
    rows = vod_setup_trace({t: table(spark, t, r) for t, r in logs.items()}, F.lit(D).cast("date")).collect()
    steps = ["setup_date", "request_date", "grant_date", "assign_date", "tuning_first", "tuning_last", "start_date", "end_date"]
    got = {r.client_id: [None if r[s] is None else str(r[s])[11:19] for s in steps] for r in rows}
    assert len(rows) == 2 and got == {
        "1000000001.box": ["10:00:04", "12:00:02", "10:00:03", "10:00:06", "10:00:07", "10:00:09", "10:00:10", "10:30:00"],
        "1000000002.box": [None] * 8}
