import datetime as dt

from tablier.sinks import tables


def test_versions_merge_and_rebuild(spark, tmp_path):
    base = str(tmp_path / "margin")
    first = spark.createDataFrame([("A", dt.date(2025, 1, 1), 1)], "department string, oper_day date, revenue int")
    tables.write_version(first, base)
    src = spark.createDataFrame([("A", dt.date(2025, 1, 1), 5), ("B", dt.date(2025, 1, 1), 2)], "department string, oper_day date, revenue int")
    tables.merge_into(spark, base, src, ["department", "oper_day"])
    got = sorted(tuple(r) for r in tables.read_latest(spark, base).collect())
    assert got == [("A", dt.date(2025, 1, 1), 5), ("B", dt.date(2025, 1, 1), 2)]
    assert tables.rebuild(spark, str(tmp_path / "diff"), lambda: src, requires=[str(tmp_path / "absent")]) is None
    assert tables.latest_version(spark, str(tmp_path / "diff")) is None
    assert tables.rebuild(spark, str(tmp_path / "diff"), lambda: src, requires=[base]) is not None
    assert tables.read_latest(spark, str(tmp_path / "diff")).count() == 2


def test_change_log_resolves_latest_and_compacts(spark, tmp_path):
    from tablier.sinks.tables import read_latest
    from tablier.streaming.changelog import append_batch, compact, current

    log = str(tmp_path / "log")
    write = append_batch(log)
    write(spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int"), 0)
    write(spark.createDataFrame([("A", 5)], "k string, v int"), 1)
    write(spark.createDataFrame([("A", 5)], "k string, v int"), 1)  # a replayed batch
    assert sorted(map(tuple, current(spark, log, ["k"]).collect())) == [("A", 5), ("B", 2)]
    out = str(tmp_path / "table")
    compact(spark, log, ["k"], out)
    assert sorted(map(tuple, read_latest(spark, out).collect())) == [("A", 5), ("B", 2)]
