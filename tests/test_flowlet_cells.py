import random
from pathlib import Path

import pyarrow.parquet as pq

from hopscope.streaming.flowlet_cells import FlowletCells
from tests.support.tables import packet, make_table_df


def reference_flowlet_count(packets):
    flow_times = sorted(
        (row["src_l4_port"], row["timestamp_seconds"]) for row in packets
    )
    consecutive_pairs = zip([(None, 0), *flow_times], flow_times)
    return sum(
        flow != prev_flow or time - prev_time > 0.05
        for (prev_flow, prev_time), (flow, time) in consecutive_pairs
    )


def make_changes_df(spark, added, removed=()):
    rows = [*(row | {"sack_perm": True} for row in added), *removed]
    return make_table_df(spark, "packets", rows).withColumnRenamed(
        "sack_perm", "is_added"
    )


def total(deltas_df):
    return sum(row[0] for row in deltas_df.collect())


def test_incremental_count_matches_reference_when_flowlets_merge_and_split(
    spark, tmp_path
):
    def make_capture_packets(name):
        times = [
            rng.randrange(-100, 300) / 100 + rng.choice([0, 0, 5_000])
            for _ in range(rng.choice([3, 150]))
        ]
        return [
            packet(
                capture_file=name, src_l4_port=rng.randrange(2), timestamp_seconds=time
            )
            for time in times
        ]

    rng = random.Random(3)
    cells = FlowletCells(spark, str(tmp_path))
    files = {name: make_capture_packets(name) for name in "abcd"}
    deltas = [
        total(
            cells.start_from(
                make_table_df(spark, "packets", sum(files.values(), [])), 0
            )
        )
    ]
    for batch_id, updates in enumerate(
        [
            {name: make_capture_packets(name) for name in names}
            for names in ("ae", "bcf", "e")
        ],
        1,
    ):
        updates["d"] = []
        batch_df = make_changes_df(
            spark,
            sum(updates.values(), []),
            [row for name in updates for row in files.get(name, [])],
        )
        deltas.append(total(cells.apply(batch_df, batch_id)))
        files |= updates
        assert sum(deltas) == reference_flowlet_count(sum(files.values(), []))
    assert any(deltas[1:])
    assert (
        total(cells.apply(batch_df, batch_id)) == deltas[-1]
        and total(cells.apply(make_changes_df(spark, []), 9)) == 0
    )


def test_batch_on_long_flow_reads_only_nearby_cells(spark, tmp_path):
    def make_packets(second):
        return [
            packet(capture_file=str(second), timestamp_seconds=second + tick / 25)
            for tick in range(25)
        ]

    cells = FlowletCells(spark, str(tmp_path))
    for batch_id, seconds in enumerate([[0, 2], range(3, 200), [200]]):
        cells.apply(
            make_changes_df(spark, sum(map(make_packets, seconds), [])), batch_id
        )
    # Corrupt the middle batch's Parquet data but keep its footer, so reading any cell from that file fails.
    [middle_file] = Path(tmp_path).glob("batch=1.*/*/*.parquet")
    content = middle_file.read_bytes()
    footer_size = pq.read_metadata(middle_file).serialized_size + 8
    middle_file.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )
    middle_file.with_name(f".{middle_file.name}.crc").unlink()
    assert (
        total(
            cells.apply(
                make_changes_df(
                    spark,
                    make_packets(1)
                    + make_packets(201)
                    + make_packets(203)
                    + make_packets(205),
                ),
                3,
            )
        )
        == -1 + 2
    )
