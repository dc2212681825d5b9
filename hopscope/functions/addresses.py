"""IP address formatting for Python workers, matching the output of :mod:`hopscope.functions.wire`."""

import sys
from ipaddress import ip_address

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def format_ip_address(packed: bytes) -> str:
    """Format a 4-byte address in dotted decimal, or a 16-byte address in RFC 5952 canonical form."""
    address = ip_address(packed)
    return (
        f"::ffff:{address.ipv4_mapped}"
        if address.version == 6 and address.ipv4_mapped
        else str(address)
    )
