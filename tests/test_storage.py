from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from logsieve.sources.filesystem import FileSystem
from logsieve.sources.inputs import read_raw_events
from logsieve.sources.key_value import put_items
from logsieve.sources.listing import (
    summarize_folders,
    list_files,
    read_footer,
    list_parquet_columns,
)
from logsieve.sources.table import Table
from tests.support import at, frame, rows

SCHEMA = {"key": "int", "value": "string", "part": "string"}


@pytest.fixture
def table(tmp_path) -> Table:
    return Table(str(tmp_path / "a table"), SCHEMA, ("part",))


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).glob("part=*/**/part-*"))


def test_unwritten_table_reads_as_empty(spark, table):
    assert table.read(spark).dtypes == list(SCHEMA.items())
    assert table.read(spark).isEmpty()


def test_replace_preserves_other_partitions(spark, table):
    table.replace(frame(spark, SCHEMA, [(1, "old", "01"), (2, "old", "02")]))
    table.replace(frame(spark, SCHEMA, [(3, "new", "02")]))
    assert rows(table.read(spark)) == [(1, "old", "01"), (3, "new", "02")]


def test_rejects_path_traversal_in_load_name(spark, store):
    with pytest.raises(ValueError, match="a load is named"):
        store.raised_alerts.replace_load(spark.range(1), "x/../..")


def test_put_items_writes_from_executors(spark, tmp_path):
    def connect():
        return nullcontext(
            lambda item: (tmp_path / str(item["key"])).write_text(item["value"])
        )

    put_items(frame(spark, SCHEMA, [(1, "one"), (2, "two")]), connect)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "1": "one",
        "2": "two",
    }


def test_json_round_trip_preserves_microseconds_nulls_and_empty_strings(
    spark, tmp_path
):
    table = Table(
        str(tmp_path / "log"), {"time": "timestamp", "text": "string"}, format="json"
    )
    records = [(None, ""), (at(microseconds=1), None), (at(1), ' é\r\n"\\\u2028 ')]
    table.overwrite(frame(spark, table.schema, records))
    assert rows(table.read(spark)) == records


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(
        frame(spark, SCHEMA, [(1, "z", "a"), (2, "z", "b"), (3, "z", "b")]), ["key"]
    )
    files_before = list_data_files(table)
    table.upsert(frame(spark, SCHEMA, [(2, "new", "b"), (4, "new", "b")]), ["key"])
    assert rows(table.read(spark), "key", "value") == [
        (1, "z"),
        (2, "new"),
        (3, "z"),
        (4, "new"),
    ]
    assert {path.parent.name for path in files_before & list_data_files(table)} == {
        "part=a"
    }


def test_json_partition_can_be_emptied(spark, table):
    table = replace(table, format="json")
    records_df = frame(
        spark, SCHEMA, [(1, "x", "a"), (2, "x", "b"), (3, None, "b"), (4, "x", "c")]
    )
    table.replace(records_df)
    table.replace_keeping(records_df.filter("key < 4"), col("key") == 3)
    assert rows(table.read(spark)) == [(3, None, "b"), (4, "x", "c")]
    assert table.read(spark).count() == 2


def test_interrupted_load_resumes_without_rewriting_files(spark, table, monkeypatch):
    records_df = frame(spark, SCHEMA, [(1, "x", "a"), (2, "x", "b"), (3, "x", "c")])
    table = replace(
        table, schema=SCHEMA | {"load": "string"}, partitions=("part", "load")
    )
    original_move = FileSystem.move

    def move_one_then_fail(fs, source, target):
        original_move(fs, source, target)
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "move", move_one_then_fail)
        table.append_once(records_df, "first")
    visible_files = list_data_files(table)
    assert table.read(spark).count() == len(visible_files) == 1

    for _ in range(2):
        table.append_once(records_df, "first")
    assert visible_files < list_data_files(table)
    assert rows(table.read(spark), *SCHEMA) == rows(records_df)


def test_listing_matches_filesystem(spark, tmp_path):
    root = tmp_path / "my store"
    for name in (
        "top",
        "a b/100%/é.json",
        "a b/100%/x",
        "_SUCCESS",
        ".hidden",
        "_staged/part",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("12345")
    listing_df = list_files(spark, "raw", f"{root}/")
    assert rows(listing_df, "object_path") == [
        ("raw/a b/100%/x",),
        ("raw/a b/100%/é.json",),
        ("raw/top",),
    ]

    top_level, nested = rows(summarize_folders(listing_df))
    assert (top_level[:4], nested[:4]) == (
        ("raw", "", 1, 5),
        ("raw", "a b/100%", 2, 10),
    )
    expected_mtime = datetime.fromtimestamp((root / "top").stat().st_mtime, UTC)
    assert abs((top_level[4] - expected_mtime).total_seconds()) < 0.002
    assert list_files(spark, "raw", str(tmp_path / "nothing")).isEmpty()


def test_lists_empty_and_deeply_nested_files_without_file_index(spark, tmp_path):
    (tmp_path / "a/b/c/d/e").mkdir(parents=True)
    (tmp_path / "a/b/c/d/e/failed.parquet").touch()
    listing_df = list_files(spark, "raw", str(tmp_path))
    assert rows(listing_df, "relative_path", "size_bytes") == [
        ("a/b/c/d/e/failed.parquet", 0)
    ]
    assert listing_df.inputFiles() == []


def test_list_parquet_columns_returns_per_file_schemas(spark, tmp_path):
    pq.write_table(
        pa.table({"a": pa.array([None], pa.int32()), "b": [True]}),
        tmp_path / "x é.parquet",
    )
    pq.write_table(pa.table({"b": ["text"]}), tmp_path / "z%20.parquet")
    (tmp_path / "broken.parquet").write_text("made up for the test")
    listing_df = list_files(spark, "raw", str(tmp_path))
    columns_df = list_parquet_columns(listing_df)
    assert rows(
        columns_df, "relative_path", "column_position", "column_name", "type_name"
    ) == [
        ("x é.parquet", 1, "a", "int32"),
        ("x é.parquet", 2, "b", "bool"),
        ("z%20.parquet", 1, "b", "string"),
    ]
    unreadable_df = listing_df.filter(read_footer(col("path")).isNull())
    assert rows(unreadable_df, "relative_path") == [("broken.parquet",)]


def test_raw_files_without_event_ids_get_deterministic_ids(spark, tmp_path):
    for name in ("one.parquet", "two.parquet"):
        pq.write_table(pa.table({"ip": ["a", "a"]}), tmp_path / name)
    first_read, second_read = (
        rows(read_raw_events(spark.read, str(tmp_path)), "event_id", "landed_at")
        for _ in range(2)
    )
    assert first_read == second_read
    assert len(dict(first_read)) == 4
    assert None not in dict(first_read).values()
