from playlog.plans import ondemand, ondemand_sql
from tests.compare import assert_same


def test_session_join_fanout(spark, root):
    fanout = ondemand.session_join_fanout_job(spark, root)
    assert_same(fanout, root, ondemand_sql.SESSION_JOIN_FANOUT_SQL, ["chain", "session_id", "number"])
    for chain in ("tuning", "start", "end"):
        numbers = [r.number for r in fanout.where(f"chain = '{chain}'").collect()]
        assert numbers == sorted(numbers, reverse=True)
