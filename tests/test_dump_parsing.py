import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopscope.operators.summaries import (
    INTEGER_BITS,
    build_integer_pattern,
    parse_lines,
)

HEAD = "1 0.5 10.0.0.1 → 10.0.0.2"
# All lines, including the malformed ones, are synthetic.
CASES = {
    f"  {HEAD} TCP 74 40000 → 5001 [SYN] Seq=0 Win=42340 Len=0 MSS=1460 SACK_PERM TSval=100 TSecr=0 WS=512": {
        "reason": None,
        "tcp_flags": "[SYN]",
        "ack": None,
        "mss": 1460,
        "sack_perm": True,
        "tsval": 100,
        "window_scale": 512,
        "src_l4_port": 40000,
    },
    f"{HEAD} TCP 74 5001 → 40000 [SYN, ACK] Seq=0 Ack=1 SACK_PERM=1": {
        "tcp_flags": "[SYN,",
        "sack_perm": False,
    },
    f"{HEAD} TCP 266 40000 → 5001 [ACK] Len=200 [TCP segment of a reassembled PDU]": {
        "tcp_flags": "[TCP"
    },
    f"{HEAD} ICMP 98 Echo (ping) request seq=1/256": {
        "tcp_flags": "",
        "seq": None,
        "dst_l4_port": None,
    },
    f"{HEAD} UDP n/a 6000 → 6001 Len=7 Len=9": {
        "reason": None,
        "total_length": None,
        "payload_length": 9,
    },
    f"{HEAD} HTTP 80 Continuation": {"reason": "too_few_tokens"},
    "1 0.5 10.0.0.1 -> 10.0.0.2 UDP 60 6000 -> 6001 Len=18": {"reason": "no_arrow"},
    f"x{HEAD} UDP 60 6000 → 6001 Len=18": {"reason": "bad_header"},
    f"{HEAD} UDP 60 6000 → 6001 Len=18, Len=18": {"reason": "bad_field"},
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(line,) for line in CASES], "line string")


def test_parses_lines_into_expected_fields(lines):
    assert {
        row.line: {name: row[name] for name in CASES[row.line]}
        for row in parse_lines(lines).collect()
    } == CASES


def test_full_flags_handles_annotations_and_sack_perm_variants(lines):
    parsed = (
        parse_lines(lines, full_flags=True).select("tcp_flags", "sack_perm").take(4)
    )
    assert [tuple(row) for row in parsed] == [
        ("[SYN]", True),
        ("[SYN, ACK]", True),
        ("[ACK]", False),
        ("", False),
    ]


@given(
    st.sampled_from(list(INTEGER_BITS)),
    st.sampled_from(["", "+", "-", "-00", "0"]),
    st.integers(),
    st.booleans(),
)
def test_integer_pattern_accepts_exactly_the_range_of_its_type(
    data_type, prefix, offset, near_limit
):
    limit = 2 ** (INTEGER_BITS[data_type] - 1)
    text = prefix + str(abs(near_limit * limit + offset))
    assert bool(re.fullmatch(build_integer_pattern(data_type), text)) == (
        -limit <= int(text) < limit
    )
