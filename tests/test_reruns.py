"""Storing jobs run twice: what the first run left is overwritten, merged, kept or resumed."""

import datetime as dt

from pyspark.sql import functions as F

from prepkit.plans import ingest, readings, recipe
from prepkit.session import job_dir
from prepkit.sources.ingest import import_csv_lines
from prepkit.sources.store import TableStore
from prepkit.streaming import readings_stream


def test_merging_the_feed_again_changes_nothing(spark, small_dir):
    first = readings.merge_readings_feed(spark, small_dir)
    again = readings.merge_readings_feed(spark, small_dir)
    assert first.count() == again.count() and again.exceptAll(first).isEmpty()
    assert TableStore(spark, job_dir(spark, "latest", small_dir)).versions("readings_latest")[-1] >= 2


def test_a_correction_in_a_later_batch_replaces_the_earlier_value(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    schema = "reading_id long, received_at timestamp_ntz, kwh double"
    store = TableStore(spark, str(tmp_path))
    readings.upsert_latest(store, "t", spark.createDataFrame([(1, day[1], 1.0), (2, day[2], 2.0)], schema))
    out = readings.upsert_latest(store, "t", spark.createDataFrame([(1, day[3], 9.0), (2, day[0], 0.0), (3, day[0], 3.0)], schema))
    assert sorted((r["reading_id"], r["kwh"]) for r in out.collect()) == [(1, 9.0), (2, 2.0), (3, 3.0)]


def test_small_batches_are_kept_beside_the_table_until_they_add_up(spark, tmp_path):
    schema = "reading_id long, received_at int, kwh double, `a.b` string"
    store, expected, merged = TableStore(spark, str(tmp_path)), {}, []
    start = [(k, 5, k / 7, f"first {k}") for k in range(20_000)] + [(None, 5, 0.0, None)]
    batches = [start, [(3, 6, 1.0, "new"), (4, 4, 1.0, "late"), (-1, 1, 1.0, None)], [(3, 7, 2.0, "newer"), (None, 6, 3.0, "no id")],
               [(3, 6, 1.0, "new")], [(k, 8, k / 3, f"second {k}") for k in range(0, 20_000, 2)]]
    for batch in batches:
        for row in batch:
            if row[0] not in expected or expected[row[0]][1] < row[1]:
                expected[row[0]] = row
        latest = readings.upsert_latest(store, "t", spark.createDataFrame(batch, schema))
        assert sorted(map(tuple, latest.collect()), key=repr) == sorted(expected.values(), key=repr)
        merged.append(store.versions("t")[-1])
    assert merged == [1, 1, 1, 1, 2] and store.changes("t") is None


def test_audit_rows_are_added_to_the_stored_ones(spark, small_dir):
    stored = lambda: TableStore(spark, job_dir(spark, "recipes", small_dir)).read("applied_steps").count()
    assert recipe.inspections_recipe_audit(spark, small_dir).count() == 4
    before = stored()
    assert recipe.inspections_recipe_audit(spark, small_dir).count() == 4
    assert stored() == before + 4


def test_source_tables_are_overwritten(spark, small_dir):
    first = ingest.ingest_source_database(spark, small_dir).collect()
    assert ingest.ingest_source_database(spark, small_dir).collect() == first


def test_a_stream_resumes_where_it_stopped(spark, small_dir):
    first = readings_stream.stream_conformed_readings(spark, small_dir).count()
    assert readings_stream.stream_conformed_readings(spark, small_dir).count() == first


def test_large_integers_survive_and_stored_uploads_stay(spark, tmp_path):
    # Made-up upload with quotes, a missing value and an integer of 20 digits.
    lines = ["id,big,note", '1,12345678901234567890,"a, ""b"""', "2,NA,x"]
    uploads = spark.createDataFrame([("a-b.v1.csv", k + 1, line) for k, line in enumerate(lines)],
                                    "file_name string, line_no long, line string")
    store = TableStore(spark, str(tmp_path))
    assert [tuple(r) for r in import_csv_lines(store, uploads).collect()] == [("a_b", 2)]
    rows = store.read("a_b").orderBy("id").collect()
    assert [(r["id"], r["big"] and int(r["big"]), r["note"]) for r in rows] == [(1, 12345678901234567890, 'a, "b"'), (2, None, "x")]
    import_csv_lines(store, uploads.withColumn("line", F.replace("line", F.lit("x"), F.lit("y"))))
    assert store.versions("a_b") == [1]


def test_jobs_do_not_grow_with_the_number_of_uploads(spark, tmp_path):
    """Made-up uploads of one layout; a name with odd characters and a column named like the file are kept."""
    def upload(files):
        lines = [(f"a%{k} é.csv", n, text) for k in range(files) for n, text in
                 [(1, '"id","some words"'), (2, f"{k},x"), (3, f"{k},NA"), (1, '"id","some words"')]]
        store = TableStore(spark, str(tmp_path / str(files)))
        spark.sparkContext.setJobGroup(f"{files} uploads", "import")
        import_csv_lines(store, spark.createDataFrame(lines, "file_name string, line_no long, line string"))
        spark.sparkContext.setJobGroup("other", "other")
        return store, len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{files} uploads"))

    (_, few), (store, many) = upload(2), upload(25)
    assert few == many
    assert store.table_names() == sorted(f"a%{k} é" for k in range(25))
    assert [tuple(r) for r in store.read("a%7 é").orderBy("some_words").collect()] == [(7, None), (7, "x")]
