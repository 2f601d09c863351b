"""Streams converge to the batch results, across batches and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from prepkit.plans.readings import daily_consumption, daily_consumption_of_latest
from prepkit.sources.store import TableStore
from prepkit.streaming import readings_stream as S


def _norm(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 9)
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_daily_stream_equals_batch_across_restart(spark, small_dir, tmp_path):
    readings = spark.read.parquet(os.path.join(small_dir, "readings.parquet"))
    src, store = str(tmp_path / "source"), TableStore(spark, str(tmp_path / "tables"))
    # Feed the table in two deliveries, with a stop between them; corrections may come before what they correct.
    first = F.hash("received_at") % 2 == 0
    for delivery in (readings.where(first), readings.where(~first)):
        delivery.write.mode("append").parquet(src)
        latest = S.merge_latest(S.read_stream(spark, src), store, "readings", str(tmp_path / "checkpoint"))
    assert _rows(daily_consumption_of_latest(latest)) == _rows(daily_consumption(readings))


def test_dedup_stream_once_per_row(spark, small_dir):
    readings = spark.read.parquet(os.path.join(small_dir, "readings.parquet"))
    src = tempfile.mkdtemp(prefix="prepkit-stream-src-")
    out = tempfile.mkdtemp(prefix="prepkit-stream-out-")
    ckpt = tempfile.mkdtemp(prefix="prepkit-stream-ckpt-")
    readings.write.mode("append").parquet(src)
    S.run_to_folder(S.deduplicate(S.read_stream(spark, src)), out, ckpt)
    readings.limit(50).write.mode("append").parquet(src)
    S.run_to_folder(S.deduplicate(S.read_stream(spark, src)), out, ckpt)
    result = spark.read.parquet(out)
    assert result.count() == readings.distinct().count()
    assert _rows(result) == _rows(readings.distinct())
