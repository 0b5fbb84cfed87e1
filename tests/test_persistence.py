"""Jobs that keep tables find them again in a later session."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

RUN = """
import json, sys
from pyspark.sql import SparkSession
from tillroll import jobs
shared, root = sys.argv[1:3]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", shared).getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
names = ("feed_incremental_load", "sales_upsert_merge", "drop_corrections_audit", "stream_monthly_totals",
         "stream_supplier_running_totals", "stream_daily_load_volume", "stream_drop_file_ingest", "report_bundle_export")
print(json.dumps({name: sorted(map(str, getattr(jobs, name)(spark, root).collect())) for name in names}))
"""


def _session(shared: str, root: str) -> dict:
    out = subprocess.run([sys.executable, "-c", RUN, shared, root], capture_output=True, text=True, check=True)
    return json.loads(out.stdout.splitlines()[-1])


def test_a_second_session_resumes_and_returns_the_same(data_root):
    shared = tempfile.mkdtemp(prefix="shared-")
    first = _session(shared, f"{data_root}/sf0.001")
    folder = os.path.join(shared, "tillroll", "feed_incremental_load")
    manifests = lambda: sorted(f for d, _, names in os.walk(folder) for f in names if "manifest" in d and f.endswith(".parquet"))
    taken = manifests()
    assert _session(shared, f"{data_root}/sf0.001") == first
    assert all(first.values())
    assert len(os.listdir(folder)) == 1
    assert set(taken) <= set(manifests())
