"""Application-layer queries over captures that include payloads."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import lookups, reassembly, tls, web
from hopscope.plans.lineage import fresh_path, scratch_table, write_table
from hopscope.sources.captures import read_frames
from hopscope.sources.tables import read_archived_captures


def _read_payload_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(read_archived_captures(spark, data_dir, "payload_captures"))


def _pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return scratch_table(
        reassembly.reassemble_streams(
            reassembly.extract_payload_segments(_read_payload_frames(spark, data_dir))
        )
    )


def reassemble_tcp_streams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each TCP sender's reassembled byte stream, and return each stream's size, gaps and checksum."""
    segments = reassembly.extract_payload_segments(
        _read_payload_frames(spark, data_dir)
    )
    stream_chunks = write_table(
        reassembly.reassemble_streams(segments),
        output or fresh_path(spark, "tcp-streams"),
    )
    return reassembly.summarize_streams(segments, stream_chunks)


def http_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HTTP request with its response status, size and latency."""
    return web.http_transactions(_pieces(spark, data_dir))


def tls_handshakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TLS handshake with its server name and either the negotiated version and cipher or failure alert."""
    return tls.tls_handshakes(_pieces(spark, data_dir))


def dns_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DNS lookup with its retries, response code, resolved addresses and latency."""
    return lookups.dns_lookups(_read_payload_frames(spark, data_dir))
