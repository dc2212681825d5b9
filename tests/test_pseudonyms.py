import re
from ipaddress import ip_address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopscope.operators.pseudonyms import MissingKey, pseudonym
from hopscope.queries import addresses
from tests.support.tables import assert_same_rows, read_stored_rows

# Dummy key for tests only.
SECRET_KEY = b"not a real secret"


def pseudonymize_address(address, num_bytes):
    packed = address.to_bytes(num_bytes)
    pseudonymized = pseudonym(
        packed.hex(":") if num_bytes == 6 else str(ip_address(packed)), SECRET_KEY
    )
    return (
        int(pseudonymized.replace(":", ""), 16)
        if num_bytes == 6
        else int(ip_address(pseudonymized))
    )


@given(
    st.sampled_from([4, 6, 16]), st.integers(0, 2**128 - 1), st.integers(0, 2**128 - 1)
)
def test_pseudonyms_preserve_common_prefix_length(num_bytes, address, xor_mask):
    address = address % 256**num_bytes
    xor_mask = xor_mask % 256**num_bytes
    assert (
        pseudonymize_address(address, num_bytes)
        ^ pseudonymize_address(address ^ xor_mask, num_bytes)
    ).bit_length() == xor_mask.bit_length()


def test_mapping_is_not_a_fixed_xor_mask_and_depends_on_key():
    # Unbiased random bit flips yield about 42 distinct masks over a byte's 256 values; a fixed mask yields one.
    assert (
        len({pseudonymize_address(address, 4) ^ address for address in range(256)}) > 30
    )
    assert pseudonym("10.0.0.1", SECRET_KEY) != pseudonym("10.0.0.1", SECRET_KEY + b"!")


def test_addresses_are_normalized_and_other_strings_are_hashed():
    assert pseudonym("2001:DB8:0:0::01", SECRET_KEY) == pseudonym(
        "2001:db8::1", SECRET_KEY
    )
    assert pseudonym("AA:00:00:00:00:0F", SECRET_KEY) == pseudonym(
        "aa:00:00:00:00:0f", SECRET_KEY
    )
    assert pseudonym("Broadcast", SECRET_KEY) == "Broadcast"
    digests = {
        pseudonym(text, SECRET_KEY)
        for text in (
            "",
            "broadcast",
            "10.0.0.01",
            " 10.0.0.1",
            "fe80::1%a",
            "fe80::1%b",
        )
    }
    assert len(digests) == 6 and all(
        re.fullmatch("x[0-9a-f]{32}", digest) for digest in digests
    )


def test_only_address_columns_change(spark, data_dir):
    rows = read_stored_rows(data_dir, "packets")
    expected = [
        row
        | {
            column: pseudonym(row[column], SECRET_KEY)
            for column in ("src_ip", "dst_ip")
        }
        for row in rows
    ]
    assert_same_rows(
        addresses.pseudonymize_packets(spark, data_dir, SECRET_KEY.decode()), expected
    )


def test_missing_key_raises_error(spark, empty_dir):
    with pytest.raises(MissingKey):
        addresses.pseudonymize_packets(spark, empty_dir)
