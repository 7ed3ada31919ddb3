"""Streaming check-in jobs: late rows count, copies count once, restarts neither lose nor repeat."""

import datetime as dt
import tempfile

from ordercash.streaming import checkins as stream
from tests.compare import frame

D = dt.datetime


def row(visit, ctype, t, sync, rep="S1", cust="K1", lat=10.0, lng=106.0):
    return dict(branch_id="B1", slsper_id=rep, cust_id=cust, visit_id=visit, check_type=ctype,
                update_time=t, sync_time=sync, lat=lat, lng=lng)


def land(spark, folder, rows):
    frame(spark, "checkins", rows).write.mode("append").parquet(folder)


def test_restart_late_rows_and_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    first = [row("V1", "IO", D(2021, 9, 1, 9), D(2021, 9, 1, 9, 5)),
             row("V1", "IO", D(2021, 9, 1, 9), D(2021, 9, 1, 9, 5)),           # exact copy
             row("V2", "DE", D(2021, 9, 1, 9, 30), D(2021, 9, 1, 9, 40), rep="S2", lat=0.0, lng=0.0)]
    land(spark, landing, first)
    stream.start(spark, landing, target, ckpt, "hourly").awaitTermination()
    stream.start(spark, landing, f"{target}-v", f"{ckpt}-v", "visits").awaitTermination()
    # Second file: V1's check-out arrives three days late, plus a copy of a row of the first file
    # (same arrival time, so it is recognised as a copy), plus a row without GPS.
    second = [row("V1", "OO", D(2021, 9, 1, 9, 45), D(2021, 9, 4, 8)),
              row("V2", "DE", D(2021, 9, 1, 9, 30), D(2021, 9, 1, 9, 40), rep="S2", lat=0.0, lng=0.0),
              row("V3", "IO", D(2021, 9, 1, 9, 50), D(2021, 9, 4, 8), rep="S2", lat=None)]
    land(spark, landing, second)
    stream.start(spark, landing, target, ckpt, "hourly").awaitTermination()
    stream.start(spark, landing, f"{target}-v", f"{ckpt}-v", "visits").awaitTermination()
    # A restart with nothing new changes nothing; nor does applying a batch again after a broken-off write.
    stream.start(spark, landing, target, ckpt, "hourly").awaitTermination()
    replay = frame(spark, "checkins", second)
    for _ in range(2):
        stream.apply_batch(spark, target, replay, stream.hourly_partials, "replayed")

    # The tables hold one merged row per key and day, however many batches touched it.
    assert stream.read_partials(spark, target).groupBy("branch_id", "check_type", "hour", "slsper_id").count().filter("count > 1").count() == 0
    assert stream.read_partials(spark, f"{target}-v").groupBy("visit_id", "day").count().filter("count > 1").count() == 0
    hourly = {(r.check_type, r.hour): (r.events, r.reps, r.gps_missing)
              for r in stream.merge_hourly(stream.read_partials(spark, target)).collect()}
    assert hourly == {("IO", D(2021, 9, 1, 9)): (2, 2, 1), ("DE", D(2021, 9, 1, 9)): (1, 1, 1),
                      ("OO", D(2021, 9, 1, 9)): (1, 1, 0)}
    visits = {r.visit_id: (r.kind, r.check_in, r.check_out, r.minutes)
              for r in stream.merge_visits(stream.read_partials(spark, f"{target}-v")).collect()}
    assert visits == {"V1": ("visit", D(2021, 9, 1, 9), D(2021, 9, 1, 9, 45), 45),
                      "V2": ("DE", None, None, None),
                      "V3": ("visit", D(2021, 9, 1, 9, 50), None, None)}


def test_file_landing_long_after_newer_ones_and_lost_checkpoint(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, target = f"{base}/landing", f"{base}/target"
    land(spark, landing, [row("V1", "IO", D(2021, 9, 9, 9), D(2021, 9, 9, 9, 5))])
    stream.start(spark, landing, target, f"{base}/one", "visits").awaitTermination()
    # Synced a week before the newest row, but its file lands only now.
    land(spark, landing, [row("V2", "IO", D(2021, 9, 2, 9), D(2021, 9, 2, 9, 5))])
    stream.start(spark, landing, target, f"{base}/one", "visits").awaitTermination()
    land(spark, landing, [row("V3", "IO", D(2021, 9, 9, 10), D(2021, 9, 9, 10, 5))])
    got = stream.run_visits(spark, landing, target, f"{base}/two")
    assert sorted(r.visit_id for r in got.collect()) == ["V1", "V2", "V3"]
