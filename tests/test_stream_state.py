"""Tests for the state contents and state store backend of stateful streaming queries."""

import re
import shutil
from datetime import timedelta

from orderloom import schemas
from orderloom.streaming.live_totals import LiveTotals
from orderloom.streaming.order_sessions import OrderSessions
from tests.helpers import NOON, assert_rows_equal, line, payload_rows

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def plain_session(spark):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_PROVIDER_KEY)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def process_batches(session, job, input_dir, batches: dict[int, list[dict]]):
    for batch_seq, lines in batches.items():
        payload_rows(session, lines, first=batch_seq).write.parquet(
            str(input_dir), mode="append"
        )
    queries = job.start(
        session.readStream.schema(schemas.PAYLOAD_ROWS).parquet(str(input_dir))
    )
    queries.awaitTermination()
    return queries.second


def assert_native_rocksdb_state(query, capsys) -> None:
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Pandas|Python|Arrow", plan)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_sessions_use_rocksdb_state_without_python_udfs(spark, drop, store, capsys):
    session = plain_session(spark)
    job = OrderSessions(session, store)
    query = process_batches(session, job, drop, dict.fromkeys([0, 48, 97], [line()]))
    assert_native_rocksdb_state(query, capsys)
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert_rows_equal(job.read().select("row_count", "last_batch"), [(2, 48), (1, 97)])


def test_replaying_uncommitted_batch_does_not_double_count_sessions(
    spark, drop, store, tmp_path
):
    session = plain_session(spark)
    process_batches(
        session, OrderSessions(session, store), drop, {0: [line()], 96: [line()]}
    )
    shutil.rmtree(tmp_path / "store" / "checkpoints" / "sessions" / "commits")
    job = OrderSessions(session, store)
    process_batches(session, job, drop, {48: [line()]})
    assert_rows_equal(job.read(), [("PO-1", NOON, NOON + timedelta(hours=96), 3, 96)])


def test_totals_use_rocksdb_state_without_python_udfs(spark, drop, store, capsys):
    session = plain_session(spark)
    job = LiveTotals(session, store)
    process_batches(
        session, job, drop, {5: [line(), line(line_no=2), line(line_no=300)]}
    )
    out_of_order_batches = {
        4: [line(qty=9), line(line_no=3)],
        6: [line(line_no=2, customer_code="NEW", qty=1)],
    }
    assert_native_rocksdb_state(
        process_batches(session, job, drop, out_of_order_batches), capsys
    )
    assert_rows_equal(job.read(), [("ACME", 3, 2250), ("NEW", 1, 250)])
