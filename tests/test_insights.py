import datetime as dt

from pyspark.sql import functions as F
from playlog.plans import insights
from playlog.plans.common import LogStore
from playlog.plans.capacity import reservation_lifetimes
from playlog.schemas import schema_of
from tests.conftest import data_root


def test_templates_learn_variable_words(spark):
    """Names without digits become a placeholder; words that seldom change stay."""
    # Failure messages made up for the test.
    towns = ["Lyon", "Nantes", "Lille", "Brest", "Dijon", "Tours", "Metz", "Nice", "Pau", "Caen"]
    texts = [f"No route to {town} from hub" for town in towns] * 2 + ["Disk full", "Disk gone", "No route to 12 from hub", None]
    rows = [(f"2026-03-28 10:00:{i:02d}.000", "500", "TRUE", text, f"box{i}") for i, text in enumerate(texts)]
    rows += [("2026-03-28 10:00:00.000", "500", "false", "Disk full", "box"), ("2026-03-28 10:00:00.000", "500", "true", "Not Found", "box")]
    tuning = spark.createDataFrame(rows, "date string, code_http string, error string, x_srm_error_message string, client_id string")
    got = {r.template: (r.failures, r.messages) for r in insights.failure_message_templates(tuning).collect()}
    assert got == {"No route to <word> from hub": (21, 11), "Disk full": (1, 1), "Disk gone": (1, 1)}


def test_template_masks_variable_parts(spark):
    # Invented failure messages for the test.
    msgs = ["Stream 12 failed on 10.1.2.3:554 for session 'abc def'",
            "Stream 977 failed on 10.9.9.9:80 for session 'x'",
            "Timeout\\nafter 30s id=deadbeef42"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r.t for r in df.select(insights.message_template(F.col("m")).alias("t")).collect()]
    assert got[0] == got[1]
    assert "12" not in got[0] and "10.1.2.3" not in got[0] and "abc" not in got[0]


def test_forecast_follows_the_better_decay_and_ignores_outages(spark):
    """Steady growth is best forecast from the latest days; refusals in an outage are no congestion."""
    # Made-up sessions: on day d, gateway A_U carries d * 1000 bits a second from 10:00 to 10:30.
    rx, tx = [], []
    for day in range(1, 6):
        at = lambda clock: f"2026-03-{day:02d} {clock}.000"
        rx += [(at("10:00:00"), "unicast", f"s{day}", "A_U.001", str(day * 1000)), (at("10:30:00"), "teardown", f"s{day}", "A_U.001", None),
               (at("10:40:00"), "unicast", f"r{day}", "A_U.001", "5000")]
        tx += [(f"s{day}", "reservation", "200 OK", "1"), (f"r{day}", "error", "453 Not Enough Bandwidth", "1")]
    requests = spark.createDataFrame([(*r, "ip", "1") for r in rx], "date string, mode string, ondemand_session_id string, "
                                     "service_group string, bitrate string, ip_rfgw string, port_rfgw string")
    replies = spark.createDataFrame(tx, "ondemand_session_id string, code string, code_http string, cseq string")
    traps = lambda days: spark.createDataFrame(
        [(f"2026-03-{d:02d} 10:{m}:00.000", "A_U", s) for d in days for m, s in (("35", "Alarm"), ("45", "OK"))] or [(None, None, None)],
        "date string, object string, state string")
    calm, = insights.gateway_demand_forecast(requests, replies, traps([])).where("hour = 10").collect()
    assert (calm.forecast_day, calm.history_days, calm.decay) == (dt.date(2026, 3, 6), 5, 0.25)
    weights = [0.25 ** age for age in range(5)]
    assert abs(calm.expected_peak_bps - sum(w * b for w, b in zip(weights, (5000, 4000, 3000, 2000, 1000))) / sum(weights)) < 1e-6
    trial = sum(w * b for w, b in zip(weights, (4000, 3000, 2000, 1000))) / sum(weights[:4])
    assert abs(calm.held_out_error - (5000 - trial) / 5000) < 1e-9
    assert calm.refusal_risk > 0.4
    down, = insights.gateway_demand_forecast(requests, replies, traps(range(1, 6))).where("hour = 10").collect()
    assert down.refusal_risk < 0.35 and down.expected_peak_bps == calm.expected_peak_bps


def test_hourly_peaks_against_instant_scan(spark):
    root = data_root("odd")
    s = LogStore(spark, root)
    res = [r for r in reservation_lifetimes(s["usrm_rx"], s["usrm_tx"]).collect() if r.rfgw_id is not None]
    peaks = {(r.rfgw_id, r.hour): (r.peak_active, r.peak_bps) for r in
             insights.hourly_peaks(s["usrm_rx"], s["usrm_tx"]).collect()}
    for (g, h), (act, bps) in list(peaks.items())[:40]:
        instants = [h] + [x for r in res if r.rfgw_id == g for x in (r.start, r.end)
                          if x is not None and h <= x < h + dt.timedelta(hours=1)]
        best_a = max(sum(1 for r in res if r.rfgw_id == g and r.start <= t and (r.end is None or t < r.end))
                     for t in instants)
        assert act == best_a
