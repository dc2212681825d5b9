"""Match DNS queries with their responses."""

import struct
import sys
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pandas_udf, try_subtract, when

from hopscope.functions.addresses import format_ip_address
from hopscope.functions.packets import request_flow_key
from hopscope.functions.wire import read_uint
from hopscope.operators.decoding import captured_payload, decode_frames
from hopscope.operators.dissection import with_applications
from hopscope.plans.shaping import filter_without_pushdown

HEADER_BYTES = 12
LONGEST_LABEL = 63
POINTER = 0xC0
# Address length in bytes for the A and AAAA record types.
ADDRESS_BYTES = {1: 4, 28: 16}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_dns_name(message: bytes, offset: int) -> tuple[bytes, int]:
    """Return a DNS name and the offset after it. Runs in Python: column expressions cannot follow compression pointers."""
    labels, pointer_offsets = [], []
    while length := message[offset]:
        if length <= LONGEST_LABEL:
            labels.append(message[offset + 1 : offset + 1 + length])
            offset += 1 + length
        elif length >= POINTER and offset not in pointer_offsets:
            pointer_offsets.append(offset)
            offset = (length - POINTER) << 8 | message[offset + 1]
        else:
            raise ValueError("a name that loops or has a reserved kind of label")
    return b".".join(labels), pointer_offsets[0] + 2 if pointer_offsets else offset + 1


def _parse_answer_addresses(message: bytes) -> Iterator[str]:
    """Yield the addresses in the answer section, stopping at the first malformed or truncated record."""
    (question_count, answer_count), offset = (
        struct.unpack_from(">2H", message, 4),
        HEADER_BYTES,
    )
    with suppress(IndexError, ValueError, struct.error):
        for _ in range(question_count):
            offset = _parse_dns_name(message, offset)[1] + 4
        for _ in range(answer_count):
            rdata_start = _parse_dns_name(message, offset)[1] + 10
            record_type, rdata_length = struct.unpack_from(
                ">H6xH", message, rdata_start - 10
            )
            offset = rdata_start + rdata_length
            if (
                offset > len(message)
                or ADDRESS_BYTES.get(record_type, rdata_length) != rdata_length
            ):
                return
            if record_type in ADDRESS_BYTES:
                yield format_ip_address(message[rdata_start:offset])


def _parse_dns_messages(messages: pd.Series) -> pd.DataFrame:
    def parse_message(message: bytes) -> tuple[str, int, str]:
        name, offset = _parse_dns_name(message, HEADER_BYTES)
        addresses = ",".join(sorted(set(_parse_answer_addresses(message))))
        return (
            name.lower().decode("latin-1"),
            int.from_bytes(message[offset : offset + 2]),
            addresses,
        )

    return pd.DataFrame(
        map(parse_message, messages), columns=["query_name", "query_type", "addresses"]
    )


def dns_lookups(frames: DataFrame) -> DataFrame:
    """Return each DNS lookup across all files, with its query count (including retries) and earliest response, if any.

    A lookup is keyed by client address and port, server, transaction id, and the name and type of the first question.
    Frames without a complete question and responses without a query are ignored. Frames are parsed before the
    shuffle, and a single aggregation matches queries with responses.
    """
    is_dns = (col("application") == "DNS") & (col("evidence") == "payload")
    parse_dns_udf = pandas_udf(
        _parse_dns_messages, "query_name string, query_type int, addresses string"
    )
    is_query = col("flags") < 0x8000
    response = F.struct(
        "epoch_ns", "capture_file", "packet_number", "flags", "dns.addresses"
    )
    client_ip, server_ip, client_port, _ = request_flow_key(is_query)
    return (
        filter_without_pushdown(with_applications(decode_frames(frames)), is_dns)
        .withColumns(
            {"flags": read_uint("l7", 2, 2), "dns": parse_dns_udf(captured_payload())}
        )
        .groupBy(
            client_ip.alias("client_ip"),
            client_port.alias("client_port"),
            server_ip.alias("server_ip"),
            read_uint("l7", 0, 2).cast("int").alias("transaction_id"),
            "dns.query_name",
            "dns.query_type",
        )
        .agg(
            count_if(is_query).alias("query_count"),
            F.min(when(is_query, col("epoch_ns"))).alias("first_ns"),
            F.min(when(~is_query, response)).alias("response"),
        )
        .where("query_count > 0")
        .withColumns(
            {
                "response_code": (col("response.flags") % 16).cast("int"),
                "wait_ns": try_subtract("response.epoch_ns", "first_ns"),
                "addresses": col("response.addresses"),
            }
        )
        .drop("response")
    )
