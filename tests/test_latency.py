"""Waiting times of lookups from two streams that are stopped and restarted."""

import math
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from docledger.streaming import latency
from tests import brute
from tests.compare import assert_same


def expected(base):
    lookups = {r["lookup_id"]: r["requested_at"] for r in brute.table(base, "lookup_requests")}
    first, hours = {}, defaultdict(list)
    for r in brute.table(base, "lookup_answers"):
        asked = lookups.get(r["lookup_id"])
        if asked is not None and r["written_at"] >= asked:
            first[r["lookup_id"]] = min(first.get(r["lookup_id"], r["written_at"]), r["written_at"])
    for i, asked in lookups.items():
        wait = first[i] - asked if i in first else None
        hours[asked.replace(minute=0, second=0, microsecond=0)].append(
            None if wait is None else (wait.days * 86400 + wait.seconds) * 1000 + wait.microseconds // 1000)
    for hour, all_waits in hours.items():
        waits = sorted(w for w in all_waits if w is not None)
        at = lambda percent: waits[math.ceil(percent * len(waits) / 100) - 1] if waits else None
        yield dict(hour=hour, lookups=len(all_waits), answered=len(waits), p50_ms=at(50), p95_ms=at(95), max_ms=at(100))


def test_whole_logs(spark, odd_dir):
    assert_same(latency.stream_lookup_latency(spark, odd_dir), list(expected(odd_dir)))


@pytest.mark.parametrize("answers_first", [False, True])
def test_restart_with_either_log_first(spark, odd_dir, answers_first):
    base, root = tempfile.mkdtemp(prefix="docledger-logs-"), tempfile.mkdtemp(prefix="docledger-run-")
    parts = {}
    for name in ("lookup_requests", "lookup_answers"):
        os.makedirs(os.path.join(base, f"{name}.parquet"))
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        half = table.num_rows // 2
        parts[name] = [table.slice(0, half), table.slice(half), table.slice(0, 0)]
    late = "lookup_requests" if answers_first else "lookup_answers"
    parts[late] = parts[late][::-1]
    for i in range(3):
        for name, tables in parts.items():
            pq.write_table(tables[i], os.path.join(base, f"{name}.parquet", f"part-{i}.parquet"))
        latency.run_latency_stream(spark, base, root, max_files_per_trigger=1)
    assert_same(latency.latency_by_hour(spark, root), list(expected(odd_dir)))
