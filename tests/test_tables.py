from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import crash_while_writing, collect_sorted, collect_rejections
from wayledger.sources.catalog import ValidatedTable, Database
from wayledger.sources.scratch import materialize, new_scratch_path
from wayledger.sources.tables import MergedTable, StoredTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_appends_accumulate_and_replace_supersedes_them(spark, target):
    table = StoredTable(spark, target, "id bigint")
    assert ids(table.read()) == [] and table.latest() == []
    table.append(spark.range(2), "a-1")
    table.append(spark.range(2, 3), "10")
    assert ids(table.read()) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"), "c")
    table.append(spark.range(9, 10), "d")
    assert ids(table.read()) == [1, 2, 9]
    assert [write.label for write in table.obsolete()] == ["10", "a-1"]
    assert table.has("a-1") and table.has("c") and not table.has("1")


def test_read_ignores_uncommitted_writes(spark, target):
    table = StoredTable(spark, target, "id bigint")
    table.replace(spark.range(1), "old")
    with crash_while_writing(target):
        table.replace(spark.range(5, 7), "new")
    assert ids(table.read()) == [0] and not table.has("new")
    table.replace(spark.range(5, 7), "new")
    assert ids(table.read()) == [5, 6]


@pytest.mark.parametrize("label", ["", "../up", "a*", "x.whole"])
def test_rejects_path_unsafe_labels(spark, target, label):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, target).append(spark.range(1), label)


def test_merged_table_defers_compaction_until_max_pending_is_exceeded(spark, target):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, target, "id bigint, n bigint", sum_by_id, max_pending=2)
    table.merge(spark.range(20_000).withColumn("n", lit(1)), "base")
    for batch_number, expected_writes in enumerate([2, 3, 1, 2], start=2):
        for _ in range(2):
            table.merge(spark.range(1).withColumn("n", lit(1)), f"batch{batch_number}")
        assert len(StoredTable(spark, target).current()) == expected_writes
        assert collect_sorted(table.read().filter("id < 2")) == [
            (0, batch_number),
            (1, 1),
        ]


def test_validated_table_enforces_types_and_resolves_columns_by_name(spark, target):
    database = Database(spark, target)
    table = ValidatedTable(database, "notes", {"id": "bigint", "note": "varchar(3)"})
    rows = [(None, "ok", 1), ("too long", "long", 2)]
    for _ in range(2):
        table.append(
            spark.createDataFrame(rows, "reason string, note string, id int"), "first"
        )
    table.append(spark.createDataFrame([(3, None)], "id int, note string"), "second")

    assert collect_sorted(table.read()) == [(1, "ok"), (3, None)]
    assert collect_sorted(table.read("second")) == [(3, None)]
    assert collect_rejections(table.rejects(), "note") == [("long", "too long")]
    table_name = f"{database.name}.notes"
    assert collect_sorted(spark.table(table_name)) == [
        (1, "ok", "first"),
        (3, None, "second"),
    ]
    assert ("note", "varchar(3)", None) in collect_sorted(
        spark.sql(f"DESCRIBE {table_name}")
    )


def test_tables_are_reregistered_from_existing_location(spark, target):
    table = ValidatedTable(Database(spark, target), "notes", {"id": "bigint"})
    table.append(spark.range(1), "one")
    table.append(spark.range(1, 2), "two")
    ValidatedTable(
        Database(spark, target, "registered_again"), "notes", {"id": "bigint"}
    )
    assert ids(spark.table("registered_again.notes")) == [0, 1]


def test_publish_replaces_catalog_table_contents(spark, target):
    database = Database(spark, target)
    steps = [
        (1, "a", [0]),
        (2, "a", [0]),
        (2, "b", [0, 1]),
        (0, None, []),
        (1, None, [0]),
    ]
    for row_count, label, expected in steps:
        assert (
            ids(database.publish("report", spark.range(row_count), label)) == expected
        )
        assert ids(spark.table(f"{database.name}.report")) == expected
    with pytest.raises(ValueError, match="other columns"):
        database.publish("report", spark.range(1).toDF("renamed"))


def test_database_rejects_conflicting_location_and_invalid_name(spark, tmp_path):
    Database(spark, str(tmp_path / "it's here"), "taken")
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, str(tmp_path / "there"), "taken")
    with pytest.raises(ValueError, match="not a valid"):
        Database(spark, str(tmp_path), "a; b")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = [
        Path(uri.removeprefix("file:"))
        for uri in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(
        f.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for f in files
    )


def test_scratch_path_falls_back_to_warehouse_without_checkpoint_dir():
    session = mock.Mock()
    session.conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    session.sparkContext.getCheckpointDir.return_value = None
    assert new_scratch_path(session, "step").startswith("hdfs:///warehouse/_scratch/")
