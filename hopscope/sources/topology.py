"""Read and validate topology documents.

A document looks like ``{"topology": {"switches": {"s1": {}}, "links": [["h1", "s1"], ["s1", "s2", {"bw": 4}]]}}``.
A node's first letter identifies its type. Link arrays mix strings with an object, so the schemas declare each value as
a string, and the JSON is validated and parsed one nesting level at a time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from hopscope.plans.shaping import filter_without_pushdown
from hopscope.sources.folders import list_files
from hopscope.sources.storage import get_hadoop_path, qualify_path

SWITCH_PREFIX, HOST_PREFIX = "s", "h"
HOST_NAME_PATTERN = r"\Ah[0-9]{1,9}\z"

ENVELOPE_SCHEMA = "document string, complete boolean, fault string"
DOCUMENT_SCHEMA = "topology string"
TOPOLOGY_SCHEMA = "switches string, links string"
LIST_SCHEMA = "array<string>"
OPTIONS_SCHEMA = "bw string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Parsed as strings, "4" and 4 are indistinguishable, so every JSON string except keys is prefixed with a marker.
STRING_MARKER = "'"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?=\s*+:))*+")({_STRING_TAIL_PATTERN})'
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a single document, or every file in a folder, as ``topology_file``, ``saved_at`` and ``content``."""
    filesystem, hadoop_path = get_hadoop_path(spark, qualify_path(spark, path))
    if filesystem.getFileStatus(hadoop_path).isDirectory():
        files_df = list_files(spark, path).contents()
    else:
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .withColumnRenamed("modificationTime", "modified_at")
        )
        files_df = files_df.withColumn("file_name", lit(hadoop_path.getName()))
    return files_df.select(
        col("file_name").alias("topology_file"),
        col("modified_at").alias("saved_at"),
        col("content").cast("string").alias("content"),
    )


def _starts_with(value: Column, prefix: str) -> Column:
    return coalesce(value.startswith(prefix), lit(False))


def _parse_json_array(value: Column) -> Column:
    return when(_starts_with(value, "["), from_json(value, LIST_SCHEMA)).otherwise(
        array()
    )


def _parse_link(parts: Column) -> Column:
    """Parse a link array into a struct of ``node1``, ``node2``, the raw ``bw`` string and a ``well_formed`` flag."""
    node1, node2, options = (get(parts, index) for index in range(3))
    has_nodes = _starts_with(node1, STRING_MARKER) & _starts_with(node2, STRING_MARKER)
    return struct(
        substr(node1, lit(2)).alias("node1"),
        substr(node2, lit(2)).alias("node2"),
        when(
            _starts_with(options, "{"), from_json(options, OPTIONS_SCHEMA)["bw"]
        ).alias("bw"),
        (has_nodes & ((size(parts) == 2) | _starts_with(options, "{"))).alias(
            "well_formed"
        ),
    )


def _is_malformed_link(link: Column) -> Column:
    is_bw_in_range = link.bw.try_cast("double").between(-(2**31), 2**31 - 1)
    return ~link.well_formed | (link.bw.isNotNull() & ~is_bw_in_range.eqNullSafe(True))


def _has_wrong_json_type(key: str, opening_bracket: str) -> Column:
    return array_contains("keys", key) & ~_starts_with(
        col("parts")[key], opening_bracket
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each document into a ``status`` and, in document order, ``switch_names``, ``links`` and linked ``nodes``.

    The status is the first failed check among ``bad_json``, ``bad_shape``, ``undeclared_switch`` and ``bad_host``,
    otherwise ``valid``. Missing ``switches`` or ``links`` default to empty. For duplicate keys, the last value is used.
    """
    marked_json = regexp_replace(
        "content", NEXT_STRING_VALUE_PATTERN, f"$1{STRING_MARKER}$2"
    )
    # Spark ignores content after the first JSON value. Only a single value parses correctly inside both wrappers.
    object_wrapper = concat(lit('{"document":'), marked_json, lit(',"complete":true}'))
    array_wrapper = concat(lit("["), "content", lit("]"))
    is_valid_json = (
        col("envelope.complete")
        & col("envelope.fault").isNull()
        & (json_array_length(array_wrapper) == 1)
    )
    matches_schema = (
        _starts_with(col("topology"), "{")
        & ~_has_wrong_json_type("switches", "{")
        & ~_has_wrong_json_type("links", "[")
    )
    undeclared_nodes = array_except("nodes", "switch_names")
    status = (
        when(~is_valid_json.eqNullSafe(True), "bad_json")
        .when(~matches_schema | exists("links", _is_malformed_link), "bad_shape")
        .when(
            exists(undeclared_nodes, lambda node: node.startswith(SWITCH_PREFIX)),
            "undeclared_switch",
        )
        .when(
            exists(
                "nodes",
                lambda node: node.startswith(HOST_PREFIX)
                & ~node.rlike(HOST_NAME_PATTERN),
            ),
            "bad_host",
        )
        .otherwise("valid")
    )
    return (
        documents_df.withColumn(
            "envelope", from_json(object_wrapper, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "topology", from_json("envelope.document", DOCUMENT_SCHEMA)["topology"]
        )
        .withColumns(
            {
                "parts": from_json("topology", TOPOLOGY_SCHEMA),
                "keys": json_object_keys("topology"),
            }
        )
        .withColumn(
            "switch_names",
            array_distinct(coalesce(json_object_keys("parts.switches"), array())),
        )
        .withColumn(
            "links",
            transform(
                transform(_parse_json_array(col("parts.links")), _parse_json_array),
                _parse_link,
            ),
        )
        .withColumn(
            "nodes",
            flatten(transform("links", lambda link: array(link.node1, link.node2))),
        )
        .select(
            "topology_file",
            "saved_at",
            status.alias("status"),
            "switch_names",
            "links",
            "nodes",
        )
    )


def get_valid_documents(documents_df: DataFrame) -> DataFrame:
    """Parse the documents and return those that pass validation."""
    return filter_without_pushdown(
        parse_documents(documents_df), col("status") == "valid"
    )
