"""Sessions, change feeds and connections across batches and restarts.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from contextlib import contextmanager, nullcontext

import pytest
from tidewater.sources.text import read_lines_stream
from tidewater.streaming import connections, sessions

MINUTE = 60_000


def test_late_lines_join_sessions_across_restarts(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    files = [f"a,0\na,{50 * MINUTE}\nno time\nb,{2**63 - 1}\nb,{-2**63}\n", f"a,{25 * MINUTE}\n", f"a,{80 * MINUTE}\na,{111 * MINUTE}\n"]
    seen = []
    for k, text in enumerate(files):
        (folder / f"{k}.txt").write_text(text)
        sessions.start_sessions(read_lines_stream(spark, str(folder), line_sep="\n"), str(tmp_path / "out"),
                                str(tmp_path / "checkpoint"), trigger={"availableNow": True}).awaitTermination()
        seen.append(sorted(r.printed for r in sessions.current_sessions(spark, str(tmp_path / "out")).collect() if r.key == "a"))
    assert seen[0] == ["(a,0,0,1)", f"(a,{50 * MINUTE},{50 * MINUTE},1)"]
    assert seen[1] == [f"(a,0,{50 * MINUTE},3)"]
    assert seen[2] == [f"(a,0,{80 * MINUTE},4)", f"(a,{111 * MINUTE},{111 * MINUTE},1)"]
    assert sessions.current_sessions(spark, str(tmp_path / "out")).where("key = 'b'").count() == 2


def test_every_opening_and_closing_is_logged(spark, tmp_path):
    rows = spark.range(1000)
    read = connections.read_connected(rows, nullcontext, f"file:{tmp_path}/good", 3)
    assert sorted(r.id for r in read.collect()) == list(range(1000))
    assert len(os.listdir(tmp_path / "good")) == 6 and connections.left_open(f"file:{tmp_path}/good") == []

    @contextmanager
    def failing(opens, closes):
        if not opens:
            raise ValueError("made up for the test")
        yield
        if not closes:
            raise ValueError("made up for the test")

    for opens, closes in ((False, True), (True, False)):
        log = str(tmp_path / f"bad-{closes}")
        with pytest.raises(Exception, match="made up"):
            connections.read_connected(rows, lambda opens=opens, closes=closes: failing(opens, closes), log, 1).collect()
        assert bool(connections.left_open(log)) != closes


# The first attempt at a task dies with its connection open; the second one succeeds.
DYING_WORKER = """
import os, sys
from contextlib import contextmanager
from pyspark import TaskContext
from tidewater import build_session
from tidewater.streaming import connections

folder = sys.argv[1]

@contextmanager
def connect():
    if TaskContext.get().attemptNumber() == 0 and not os.path.exists(folder + "/calm"):
        os._exit(1)
    yield

spark = build_session("local[2, 3]", shuffle_partitions=2)
spark.range(100).write.mode("ignore").parquet(folder + "/in")
stream = spark.readStream.schema("id long").parquet(folder + "/in")
try:
    connections.start_connected(stream, folder + "/out", folder + "/cp", connect, trigger={"availableNow": True}).awaitTermination()
    print("landed", connections.landed_rows(spark, folder + "/out", stream.schema).distinct().count())
except Exception as error:
    print("failed", "connections left open" in str(error))
"""


def test_a_worker_that_dies_with_its_connection_open_fails_the_run(tmp_path):
    def run():
        done = subprocess.run([sys.executable, "-c", DYING_WORKER, str(tmp_path)], capture_output=True, text=True, timeout=300,
                              env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        return done.stdout.splitlines()[-1]

    assert run() == "failed True"
    (tmp_path / "calm").touch()
    assert run() == "landed 100"
