"""Test that reading large captures in splits returns the same frames as a sequential read."""

import random

import pytest

from hopscope.sources.captures import (
    summarize_captures,
    compute_capture_splits,
    format_frame_dump,
    read_frames,
)
from hopscope.sources.folders import list_files
from tests.support import plain_captures, wire
from tests.support.tables import assert_same_rows, write_files

SPLIT_BYTES = 300_000


@pytest.fixture(scope="module")
def files():
    """Return splittable and unsplittable captures. Their contents and corruption are synthetic."""
    rng = random.Random(11)
    frames = [rng.randbytes(rng.choice([0, 61, 1514, 1514, 9000])) for _ in range(500)]

    def build_section(order, section_frames):
        headers = (
            wire.section(order)
            + wire.interface(order)
            + wire.interface(order, link_layer=101, resolution=9)
        )
        packets = (
            wire.packet_block(frame, ticks, ticks % 2, order)
            for ticks, frame in enumerate(section_frames)
        )
        return headers + b"".join(
            block + wire.block(5, bytes(700), order) * (rng.random() < 0.2)
            for block in packets
        )

    def build_interleaved_section(order):
        """Build a section that adds an interface with its own timestamp resolution and offset every 50 frames."""
        return wire.section(order) + b"".join(
            wire.interface(order, 100 + index, 3 + index % 7, offset=index)
            * (index % 50 == 0)
            + wire.packet_block(frame, index, rng.randint(0, index // 50), order)
            for index, frame in enumerate(frames)
        )

    valid_pcapng = build_section(">", frames)
    splittable = {
        "little.pcap": wire.pcap(frames),
        "big.pcap": wire.pcap(frames, ">", nanoseconds=True),
        "cut_short.pcap": wire.pcap(frames)[:-20_001],
        "blocks.pcapng": valid_pcapng,
        "broken_midway.pcapng": valid_pcapng[:700_000] + valid_pcapng[700_002:],
        "two_sections.pcapng": build_section("<", frames[:300])
        + build_section("<", frames[300:]),
        "changing_order.pcapng": build_interleaved_section("<")
        + build_section(">", frames[:9])
        + build_interleaved_section(">"),
        "section_without_interfaces.pcapng": valid_pcapng
        + wire.section()
        + wire.packet_block(b"lost")
        + valid_pcapng,
    }
    unsplittable = {
        "undeclared.pcapng": valid_pcapng
        + wire.packet_block(b"lost", on=2, order=">")
        + valid_pcapng,
        "carries_captures.pcap": wire.pcap([wire.pcap(frames[:160])] * 3),
        "one_long_record.pcap": wire.pcap([frames[0], bytes(10**6), frames[1]]),
        "foreign.pcap": rng.randbytes(10**6),
    }
    return splittable, unsplittable


@pytest.fixture(scope="module")
def locations(spark, files, tmp_path_factory):
    return list_files(
        spark, write_files(tmp_path_factory.mktemp("large"), files[0] | files[1])
    ).locations()


def test_splits_only_files_with_verified_boundaries(files, locations):
    split_counts = dict(
        compute_capture_splits(locations, SPLIT_BYTES, tasks=4)
        .groupBy("file_name")
        .count()
        .collect()
    )
    assert set(split_counts) == set(files[0]) and min(split_counts.values()) >= 3


@pytest.mark.parametrize("container", [None, "pcapng"])
def test_split_read_matches_sequential_read(files, locations, monkeypatch, container):
    for limit in ("MOST_BYTES_PER_TASK", "TASK_BYTES"):
        monkeypatch.setattr(f"hopscope.sources.captures.{limit}", SPLIT_BYTES)
    captures = [
        plain_captures.read_capture(name, content)
        for group in files
        for name, content in group.items()
    ]
    matching_captures = (
        capture for capture in captures if container in (None, capture["container"])
    )
    expected = [
        {**frame, "state": capture["state"]}
        for capture in matching_captures
        for frame in capture["frames"]
    ]
    frames_df = read_frames(locations, container)
    assert_same_rows(format_frame_dump(frames_df), expected)
    assert_same_rows(
        frames_df.select("capture_file", "packet_number", "state", "timestamp_seconds"),
        expected,
    )


def test_capture_summary_aggregates_splits(files, locations, monkeypatch):
    for limit in ("MOST_BYTES_PER_TASK", "TASK_BYTES"):
        monkeypatch.setattr(f"hopscope.sources.captures.{limit}", SPLIT_BYTES)
    expected = [
        plain_captures.read_capture(name, content)
        for group in files
        for name, content in group.items()
    ]
    assert_same_rows(summarize_captures(locations), expected)
