import os
import random
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import BufferReader, fs

from hopscope.sources.folders import (
    Workload,
    _read_split_lines,
    list_files,
    iter_listing_batches,
)
from hopscope.sources.storage import write_file_atomically, write_named_files
from tests.support.tables import assert_same_rows, write_files

FILES = {
    "a.txt": b"1",
    "b ü%20+[1].txt": b"22",
    "empty.txt": b"",
    "_first.txt": b"4",
    "at 12:00.txt": b"5",
}


def test_lists_all_matching_files_non_recursively(spark, tmp_path):
    folder = tmp_path / "in [1] %41"
    write_files(folder, {**FILES, "other.TXT": b"x"})
    for subfolder in ("old", "day=1", "folder.txt"):
        write_files(folder / subfolder, {"below.txt": b"x"})
    files = list_files(spark, str(folder), [".txt"])
    expected = [
        {"file_name": name, "size_bytes": len(data), "content": data}
        for name, data in FILES.items()
    ]
    assert_same_rows(files.listing.drop("modified_at"), expected)
    assert_same_rows(files.contents().drop("modified_at"), expected)


def test_folder_is_listed_lazily_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr("hopscope.sources.folders.NAMES_PER_BATCH", 10)
    names = [f"{number}.txt" for number in range(35)]
    batches = iter_listing_batches(
        "file:" + write_files(tmp_path, dict.fromkeys(names, "a")), [".txt"]
    )
    assert next(batches)["size_bytes"].to_pylist() == [1] * 10
    write_files(tmp_path, dict.fromkeys(names, "ab"))
    assert [batch["size_bytes"].to_pylist() for batch in batches] == [
        [2] * 10,
        [2] * 10,
        [2] * 5,
    ]


def test_listing_computes_workload_without_extra_job(spark, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        files = list_files(spark, write_files(tmp_path, FILES), [".txt"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("listing")) <= 1
    assert (
        files.workload
        == Workload.of(files.listing)
        == Workload(sc.defaultParallelism, 5, 5, 2)
    )
    empty_selections = (
        files.without(files.listing),
        files.only(files.listing.limit(0)),
        list_files(spark, str(tmp_path), ["x"]),
    )
    assert {selection.workload for selection in empty_selections} == {
        Workload(sc.defaultParallelism, 0, 0, 0)
    }


def test_reads_only_selected_files(spark, tmp_path):
    files = list_files(spark, write_files(tmp_path, FILES), [".txt"])
    selected_df = files.without(
        spark.createDataFrame([("a.txt",)], "file_name string")
    ).contents()
    expected = [
        {"file_name": name, "content": data}
        for name, data in FILES.items()
        if name != "a.txt"
    ]
    assert_same_rows(selected_df.select("file_name", "content"), expected)
    assert (
        "content:binary"
        not in selected_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 64, 10_000])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    lines_by_file = {
        "ended.txt": ["one\r", "", "a\rb → c", "x" * 200, "", "last"],
        "open.txt": ["→" * 30, "no line feed"],
        "blank.txt": [""],
    }
    texts = {
        name: "\n".join(lines) + ("" if name == "open.txt" else "\n")
        for name, lines in lines_by_file.items()
    }
    folder = write_files(
        tmp_path, {**texts, "empty.txt": "", "latin.txt": b"caf\xe9\n"}
    )
    expected = [
        {"file_name": name, "line_number": number, "line": line}
        for name, lines in {
            **lines_by_file,
            "empty.txt": [None],
            "latin.txt": ["caf�"],
        }.items()
        for number, line in enumerate(lines, start=1)
    ]
    assert_same_rows(list_files(spark, folder).lines(piece_bytes), expected)


@given(st.text("ab\n"), st.integers(1, 9))
def test_splits_align_to_line_boundaries_and_cover_file(text, length):
    content = text.encode()
    splits = [
        _read_split_lines(BufferReader(content), start, length)
        for start in range(0, len(content), length)
    ]
    assert b"".join(splits) == content
    assert all(split.endswith(b"\n") for split in list(filter(None, splits))[:-1])


def test_write_named_files_orders_chunks_and_never_overwrites(spark, tmp_path):
    write_files(tmp_path, {"kept": "old"})
    chunks = [
        ("new", 2, b"b"),
        ("kept", 1, b"new"),
        ("new", 1, b"a"),
        ("nothing", None, b""),
    ]
    write_named_files(
        spark.createDataFrame(chunks, "file_name string, position int, content binary"),
        str(tmp_path),
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "kept": "old",
        "new": "ab",
        "nothing": "",
    }


def test_failed_atomic_write_leaves_no_partial_files(tmp_path):
    def iter_failing_chunks():
        yield b"half"
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_file_atomically(
            fs.LocalFileSystem(), str(tmp_path), "dump.txt", iter_failing_chunks()
        )
    with pytest.raises(ValueError):
        write_file_atomically(fs.LocalFileSystem(), str(tmp_path), "../elsewhere", [])
    assert os.listdir(tmp_path) == []


def test_file_selection_does_not_broadcast_file_names(spark, tmp_path, monkeypatch):
    files = list_files(spark, write_files(tmp_path, FILES), [".txt"])
    monkeypatch.setattr(type(files), "chosen", lambda _self, _folder, listing: listing)
    for selected_df, expected_count in (
        (files.only(files.listing), len(FILES)),
        (files.without(files.listing), 0),
    ):
        assert len(selected_df.collect()) == expected_count
        assert (
            "Broadcast"
            not in selected_df._jdf.queryExecution().executedPlan().toString()
        )


def test_write_named_files_uses_small_batches(
    plain_session, small_batches_only, tmp_path
):
    plain_session.conf.set("spark.sql.shuffle.partitions", "1")
    exprs = (
        "string(id) AS file_name",
        "0 AS position",
        "binary(repeat('x', 200000)) AS content",
    )
    write_named_files(plain_session.range(60).selectExpr(*exprs), str(tmp_path))
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"x" * 200_000] * 60


def test_read_task_yields_small_batches(spark, small_batches_only, tmp_path):
    files = list_files(
        spark,
        write_files(tmp_path, {f"{number}.txt": "x" * 200_000 for number in range(60)}),
    )
    single_task_files = replace(files, workload=replace(files.workload, cores=1))
    assert (
        single_task_files.lines().selectExpr("sum(length(line))").first()[0]
        == 60 * 200_000
    )


def test_large_chunks_are_written_in_small_batches(
    plain_session, small_batches_only, tmp_path
):
    random_bytes = random.Random(5).randbytes(6 * 2**20 + 1)
    files = {
        "long": [random_bytes, b"", b"end"],
        "even": [random_bytes[: 2**20], random_bytes[: 2**21]],
        "empty": [b""],
    }
    rows = [
        (name, position, chunk)
        for name, chunks in files.items()
        for position, chunk in enumerate(chunks)
    ]
    chunks_df = plain_session.createDataFrame(
        rows[::-1], "file_name string, position int, content binary"
    )
    write_named_files(chunks_df, str(tmp_path))
    written = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert written == {name: b"".join(chunks) for name, chunks in files.items()}
