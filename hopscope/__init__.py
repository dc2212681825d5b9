"""Packet-capture analytics for switched networks, on Apache Spark."""

__version__ = "0.1.0"
