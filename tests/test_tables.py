"""Test table storage: atomic commits, bucketing, idempotent batch writes and merges by key."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from chartlake import schemas
from chartlake.session import create_local_df
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.storage import Folder
from chartlake.sources.table import MicroBatch, BucketSpec, Table

SCHEMA = schemas.schema(part=schemas.STRING, number=schemas.INT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, BucketSpec("part", 4))


def rows(spark, *values):
    return create_local_df(spark, values, SCHEMA)


def make_partitions_df(spark, *keys):
    return create_local_df(spark, zip(keys), "part string")


def test_arbitrary_string_keys_can_be_stored_and_deleted(spark, table):
    keys = [
        "",
        "007",
        "7",
        "a/b",
        "..",
        "a=b",
        "100%",
        "%2F",
        "a b ",
        "*",
        "[a]",
        "{a,b}",
        "a+b",
    ]
    table.append(rows(spark, *((key, n) for n, key in enumerate(keys))))
    assert sorted(row.part for row in table.read().collect()) == sorted(keys)
    table.delete(make_partitions_df(spark, *keys[::2]))
    assert sorted(row.part for row in table.read().collect()) == sorted(keys[1::2])


def test_lookup_reads_one_bucket_using_original_bucket_count(spark, table, tmp_path):
    table.append(rows(spark, *((str(n), n) for n in range(50))))
    reopened = Table(spark, str(tmp_path / "a table"), SCHEMA, BucketSpec("part", 99))
    matched_df = reopened.matching(make_partitions_df(spark, "7"))
    assert matched_df.collect() == [("7", 7)] and len(matched_df.inputFiles()) == 1


def test_rows_are_sorted_within_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), SCHEMA, BucketSpec("part", 1, sort_by=["number"])
    )
    assert (
        table.append(rows(spark, *(("ab"[n % 2], n * 37 % 100) for n in range(100))))
        == 100
    )
    assert [row.number for row in table.read().collect()] == list(range(100))


def test_append_rejects_missing_column(spark, table):
    with pytest.raises(ValueError, match="number"):
        table.append(rows(spark, ("a", 1)).drop("number"))


@pytest.mark.parametrize("nothing", ["false", "number < 0"])
def test_empty_append_adds_no_folder(spark, table, nothing):
    df = spark.range(5).selectExpr("'a' AS part", "int(id) AS number")
    assert table.append(df.filter(nothing)) == 0
    assert table.version().folders == []


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rows(spark, ("a", 0), ("b", 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("part", "int(1 / number) AS number"))
    assert sorted(table.read().collect()) == [("a", 0), ("b", 1)]


def test_replace_preserves_reader_snapshot_and_old_files(spark, table):
    table.append(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.selectExpr("part", "number + 1 AS number")) == 1
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("a", 2)])
    [unused_folder] = table.unused_folders()
    assert any(Path(unused_folder).glob("*.parquet"))


def test_batch_replay_is_idempotent_per_stream(spark, table):
    batches = [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("two", 0),
        MicroBatch("one", 1),
    ]
    assert [table.append(rows(spark, ("a", 1)), batch) for batch in batches] == [
        1,
        0,
        1,
        1,
    ]


def test_append_retries_after_concurrent_commit(spark, table, monkeypatch):
    original_create_text = Folder.create_text

    def create_text_with_conflict(folder, name, text):
        monkeypatch.setattr(Folder, "create_text", original_create_text)
        table.append(rows(spark, ("quick", 1)))
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_with_conflict)
    table.append(rows(spark, ("slow", 2)))
    assert sorted(table.read().collect()) == [("quick", 1), ("slow", 2)]


def test_resolves_latest_version(table):
    for expected_version in range(10):
        assert table.version().number == expected_version
        table.create()


def test_keyed_table_upserts_and_deletes_across_compactions(spark, warehouse):
    keyed_table = KeyedTable(warehouse, "keyed", SCHEMA, ["part"], max_pending=2)
    expected = {}
    for changes in (
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {None: None},
        {None: 5, "b": None},
    ):
        keyed_table.merge(
            rows(spark, *changes.items()).selectExpr(
                "*", "number IS NULL AS is_deleted"
            )
        )
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert sorted(keyed_table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert keyed_table.read(rows(spark, ("a", 0)).select("part")).collect() == [
        ("a", 3)
    ]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def test_temporary_folder_is_deleted_on_exit(spark):
    with Folder.temporary(spark, "test") as folder:
        folder.create_text("note", "text")
    assert not folder.exists(".")
