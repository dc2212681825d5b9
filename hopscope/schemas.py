"""Table schemas and key column definitions."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()

# Source and destination endpoints for one direction of a connection.
ENDPOINT_COLUMNS = ("src_ip", "dst_ip", "src_l4_port", "dst_l4_port")
FLOW_KEY = (*ENDPOINT_COLUMNS, "protocol")
# Join key for matching a TCP segment across hops. Excludes sequence numbers, which are relative to each file.
SEGMENT_KEY = ("tsval", "tsecr", "payload_length", *FLOW_KEY)
FRAME_KEY = ("capture_file", "packet_number")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PACKET_SCHEMA = build_schema(
    id=LONG,
    packet_number=LONG,
    timestamp_seconds=DOUBLE,
    src_ip=TEXT,
    dst_ip=TEXT,
    protocol=TEXT,
    total_length=INT,
    tcp_flags=TEXT,
    seq=LONG,
    ack=LONG,
    window_size=LONG,
    payload_length=INT,
    mss=INT,
    sack_perm=BOOLEAN,
    tsval=LONG,
    tsecr=LONG,
    window_scale=INT,
    capture_direction=TEXT,
    src_port_id=LONG,
    dst_port_id=LONG,
    src_l4_port=INT,
    dst_l4_port=INT,
    capture_file=TEXT,
)

NETWORK_TABLE_SCHEMAS = {
    "switches": build_schema(id=LONG, name=TEXT, location=TEXT),
    "ports": build_schema(id=LONG, switch_id=LONG, port_number=INT, description=TEXT),
    "links": build_schema(
        id=LONG, port1_id=LONG, port2_id=LONG, link_type=TEXT, bandwidth=INT
    ),
    "end_hosts": build_schema(
        id=LONG, name=TEXT, ip_address=TEXT, mac_address=TEXT, location=TEXT
    ),
}

TABLE_SCHEMAS = {
    "packets": PACKET_SCHEMA,
    **NETWORK_TABLE_SCHEMAS,
    "capture_files": build_schema(capture_file=TEXT, arrived_at=TIME, content=BYTES),
    "payload_captures": build_schema(capture_file=TEXT, arrived_at=TIME, content=BYTES),
    "dump_lines": build_schema(
        dump_file=TEXT, line_number=LONG, line=TEXT, arrived_at=TIME
    ),
    "topology_files": build_schema(topology_file=TEXT, saved_at=TIME, content=TEXT),
    "ingest_log": build_schema(
        file_name=TEXT, attempted_at=TIME, status=TEXT, detail=TEXT
    ),
    "flow_labels": build_schema(
        src_ip=TEXT,
        dst_ip=TEXT,
        src_l4_port=INT,
        dst_l4_port=INT,
        protocol=TEXT,
        app_class=TEXT,
    ),
}
