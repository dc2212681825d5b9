"""Tests for capture merging. The captures and their extreme timestamps are synthetic."""

import struct

import pytest

from hopscope.ingest import merging
from hopscope.sources.tables import read_tables
from tests.support import plain_captures, plain_ingest, wire
from tests.support.site import crash_after
from tests.support.tables import assert_same_rows, write_files


@pytest.fixture
def merge(spark, site, tmp_path):
    def run_merge(captures):
        topology_tables = read_tables(spark, site.tables, "ports", "switches")
        merging.merge_captures(
            write_files(tmp_path / "in", captures), str(tmp_path), *topology_tables
        )
        return merging.read_merged_frames(spark, str(tmp_path))

    return run_merge


def read_output_captures(tmp_path):
    paths = tmp_path.glob("captures/*.pcapng")
    return {
        path.name: plain_captures.read_capture(path.name, path.read_bytes())
        for path in paths
    }


def test_merges_accepted_frames_and_reports_rejected_files(
    spark, site, merge, tmp_path
):
    expected = list(plain_ingest.reference_merged_frames(site.tables))
    assert_same_rows(merge(site.captures), expected)
    captures = read_output_captures(tmp_path).values()
    assert {capture["state"] for capture in captures} == {"ok"}
    assert sum(capture["frame_count"] for capture in captures) == len(expected)
    rejects_df = spark.read.parquet(
        str(tmp_path / "captures" / "rejects.parquet")
    ).drop("packet_number")
    assert_same_rows(rejects_df, plain_ingest.get_rejects(site.capture_outcomes))


def test_frames_with_same_timestamp_are_balanced_across_parts(
    merge, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "fresh_path", lambda *_: str(tmp_path / "parts"))
    frames = [number.to_bytes(2) * (1 + number % 3) for number in range(3_000)]
    captures = {"s1-eth2_in.pcap": frames[1_000:], "s1-eth1_out.pcap": frames[:1_000]}
    merge(
        {
            name: wire.pcap(file_frames, times=[5] * len(file_frames))
            for name, file_frames in captures.items()
        }
    )
    [capture] = read_output_captures(tmp_path).values()
    assert [bytes.fromhex(frame["frame_hex"]) for frame in capture["frames"]] == frames
    sizes = [path.stat().st_size for path in tmp_path.glob("parts/*/*")]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def test_extreme_timestamps_and_lengths_are_preserved_or_rejected(
    spark, merge, tmp_path
):
    interfaces = wire.interface(offset=-86_401) + wire.interface(
        link_layer=101, resolution=0
    )
    max_length_block = wire.block(
        6, struct.pack("<5I", 1, 0, 86_400, 1, 2**32 - 1) + b"c"
    )
    packets = (
        wire.packet_block(b"a", 1)
        + wire.packet_block(b"b", 2**40, on=1)
        + max_length_block
    )
    merge({"s1-eth1_in.pcapng": wire.section() + interfaces + packets})
    frames = {
        name: capture["frames"][0]
        for name, capture in read_output_captures(tmp_path).items()
    }
    assert {
        name: (frame["epoch_ns"], frame["link_layer"]) for name, frame in frames.items()
    } == {
        "s1_1969-12-30.pcapng": (-86_400_999_999_000, 1),
        "s1_1970-01-02.pcapng": (86_400 * 10**9, 101),
    }
    assert (
        b"\xff" * 4 + b"c"
        in (tmp_path / "captures" / "s1_1970-01-02.pcapng").read_bytes()
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/captures/rejects.parquet")
    assert rejects_df.collect() == [("s1-eth1_in.pcapng", 2, "bad_time")]


def test_rerun_overwrites_output_only_on_success(merge, tmp_path, monkeypatch):
    merge({"s1-eth1_in.pcap": wire.pcap([b"first"])})
    initial_output = read_output_captures(tmp_path)
    updated_captures = {
        "s1-eth1_in.pcap": b"",
        "s2-eth1_in.pcap": wire.pcap([b"second"]),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            merging, "write_files_in_ranges", crash_after(merging.write_files_in_ranges)
        )
        merge(updated_captures)
    assert read_output_captures(tmp_path) == initial_output
    assert [row.interface_name for row in merge(updated_captures).collect()] == [
        "s2-eth1_in"
    ]
