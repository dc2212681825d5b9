"""Keyed, prefix-preserving address pseudonymization (Xu, Fan, Ammar and Moon, 2002).

A keyed hash of the preceding bits decides whether each address bit is flipped, so two pseudonyms share exactly as
many leading bits as the original addresses. This preserves flows and subnets. Each task computes the mapping
independently, so there is no shuffle and no address-to-pseudonym table is ever materialized.
"""

import hashlib
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from ipaddress import ip_address

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from hopscope.functions.addresses import format_ip_address

MAC_ADDRESS_PATTERN = re.compile(r"[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}")
ADDRESS_CACHE_SIZE = 2**17

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MissingKey(ValueError):
    """Raised when no secret key is given, since anyone could reverse pseudonyms generated with a known key."""


def _pseudonymize_bytes(address: bytes, keyed_hash: Callable[[bytes], bytes]) -> bytes:
    """Pseudonymize a packed address with one hash per byte, which supplies a flip bit for each of its 255 prefixes."""
    result = bytearray()
    for index, byte in enumerate(address):
        flip_bits = int.from_bytes(keyed_hash(bytes([len(address)]) + address[:index]))
        result.append(
            byte
            ^ sum(
                (flip_bits >> ((256 | byte) >> bit + 1) & 1) << bit for bit in range(8)
            )
        )
    return bytes(result)


def pseudonym(address: str, key: bytes) -> str:
    """Map an IPv4, IPv6 or MAC address to a pseudonym of the same type. Keep ``Broadcast`` and hash any other text."""
    derived_key = hashlib.blake2b(key).digest()

    def keyed_hash(message: bytes) -> bytes:
        return hashlib.blake2b(message, digest_size=32, key=derived_key).digest()

    if address == "Broadcast":
        return address
    if MAC_ADDRESS_PATTERN.fullmatch(address):
        return _pseudonymize_bytes(
            bytes.fromhex(address.replace(":", "")), keyed_hash
        ).hex(":")
    try:
        # ip_address would accept a zone id such as %eth0, but the packed form silently drops it.
        packed = ip_address("" if "%" in address else address).packed
    except ValueError:
        return "x" + keyed_hash(b"\0" + address.encode())[:16].hex()
    return format_ip_address(_pseudonymize_bytes(packed, keyed_hash))


def pseudonymize_addresses(packets: DataFrame, key: bytes) -> DataFrame:
    """Replace each source and destination address with its :func:`pseudonym` under the secret ``key``."""
    if not key:
        raise MissingKey("pseudonyms need a secret key")

    @pandas_udf("string")
    def pseudonymize_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cached_pseudonym = lru_cache(ADDRESS_CACHE_SIZE)(partial(pseudonym, key=key))
        for addresses in batches:
            yield addresses.map(cached_pseudonym, na_action="ignore")

    return packets.withColumns(
        {column: pseudonymize_udf(column) for column in ("src_ip", "dst_ip")}
    )
