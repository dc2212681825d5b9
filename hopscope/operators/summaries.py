"""Parse the summary lines of text dumps: ``number time source → destination protocol length description``.

A line is never turned into an array of all its tokens. It is respaced once, so that every token stands between two
plain spaces, and values are then cut out by substring search, which keeps the whole parse in generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from hopscope.functions.names import DUMP_SUFFIX
from hopscope.functions.wire import TCP_FLAGS
from hopscope.plans.shaping import filter_without_pushdown

ARROW = "→"
MIN_TOKENS = 10
SACK_TOKEN = "SACK_PERM"
OLD_SACK_TOKEN = "SACK_PERM=1"
# The labelled numbers of a description: packet column, label and type.
LABELLED_FIELDS = {
    "seq": ("Seq=", "bigint"),
    "ack": ("Ack=", "bigint"),
    "window_size": ("Win=", "bigint"),
    "payload_length": ("Len=", "int"),
    "mss": ("MSS=", "int"),
    "tsval": ("TSval=", "bigint"),
    "tsecr": ("TSecr=", "bigint"),
    "window_scale": ("WS=", "int"),
}
INTEGER_BITS = {"int": 32, "bigint": 64}
WHITESPACE_PATTERN = r"\p{IsWhite_Space}++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
PORT_PAIR_PATTERN = rf" (\d++ {ARROW} \d++) "
FLAG_GROUP_PATTERN = r" (\[(?:{0})(?:, (?:{0}))*+\]) ".format("|".join(TCP_FLAGS))


def build_integer_pattern(data_type: str) -> str:
    """A regular expression for exactly the decimal integers that fit ``data_type``."""
    limit = str(2 ** (INTEGER_BITS[data_type] - 1))
    as_long_but_smaller = (
        rf"{limit[:place]}[0-{int(digit) - 1}]\d{{{len(limit) - place - 1}}}"
        for place, digit in enumerate(limit)
        if digit != "0"
    )
    return rf"(?:[+-]?0*(?:\d{{1,{len(limit) - 1}}}+|{'|'.join(as_long_but_smaller)})|-0*+{limit})"


def _build_invalid_field_pattern() -> str:
    """Matches any labelled token whose value does not fit its type, be it the label's last token or not.

    Nine digits fit every type, so for most tokens the label need not be looked at.
    """
    branches = []
    for data_type in INTEGER_BITS:
        labels = "|".join(
            f" {label}"
            for label, own_type in LABELLED_FIELDS.values()
            if own_type == data_type
        )
        branches.append(f"(?<={labels})(?!{build_integer_pattern(data_type)} )")
    return rf"=(?!\d{{1,9}}+ )(?:{'|'.join(branches)})"


def _extract_last_token_value(prefix: str) -> Column:
    """The rest of the last token that starts with ``prefix``, null if none does."""
    rest = substring_index(substring_index("text", f" {prefix}", -1), " ", 1)
    return when(col("text").contains(f" {prefix}"), rest)


def _has_token(token: str) -> Column:
    return col("text").contains(f" {token} ")


def _parse_flags(full_flags: bool) -> dict[str, Column]:
    if full_flags:
        return {
            "tcp_flags": regexp_extract("text", FLAG_GROUP_PATTERN, 1),
            "sack_perm": _has_token(SACK_TOKEN) | _has_token(OLD_SACK_TOKEN),
        }
    return {
        "tcp_flags": coalesce(
            concat(lit("["), _extract_last_token_value("[")), lit("")
        ),
        "sack_perm": _has_token(SACK_TOKEN),
    }


def parse_lines(lines: DataFrame, full_flags: bool = False) -> DataFrame:
    """Add the packet values of each ``line``, and the ``reason`` for which it is unusable, if any.

    ``tcp_flags`` is a line's last token that opens a bracket, so ``[SYN, ACK]`` gives ``[SYN,`` and a later remark
    hides the flags. With ``full_flags`` it is the whole flag group, and ``SACK_PERM=1`` is understood as well.
    """

    def token(place: int) -> Column:
        return get("head", place)

    has_header = col("text").rlike(
        rf"\A {build_integer_pattern('bigint')} {DECIMAL_PATTERN} "
    )
    seconds = col("timestamp_seconds")
    reason = (
        when(col("line").isNull(), None)
        .when(token(MIN_TOKENS + 1).isNull(), "too_few_tokens")
        .when(~_has_token(ARROW), "no_arrow")
        .when(seconds.isNull() | (F.abs(seconds) == float("inf")), "bad_header")
        .when(col("text").rlike(_build_invalid_field_pattern()), "bad_field")
    )
    values = {
        "reason": reason,
        "packet_number": when(seconds.isNotNull(), token(1).try_cast("bigint")),
        "src_ip": token(3),
        "dst_ip": token(5),
        "protocol": token(6),
        "total_length": when(token(7).rlike(r"\A\d+\z"), token(7).try_cast("int")),
        "src_l4_port": when(
            col("ports") != "", substring_index("ports", " ", 1).try_cast("int")
        ),
        "dst_l4_port": when(
            col("ports") != "", substring_index("ports", " ", -1).try_cast("int")
        ),
        **{
            name: _extract_last_token_value(label).try_cast(data_type)
            for name, (label, data_type) in LABELLED_FIELDS.items()
        },
        **_parse_flags(full_flags),
    }
    return (
        lines.withColumn(
            "text",
            regexp_replace(concat(lit(" "), "line", lit(" ")), WHITESPACE_PATTERN, " "),
        )
        .withColumns(
            {
                "head": split("text", " ", MIN_TOKENS + 2),
                "ports": regexp_extract("text", PORT_PAIR_PATTERN, 1),
            }
        )
        .withColumn("timestamp_seconds", when(has_header, token(2).try_cast("double")))
        .withColumns(values)
        .drop("text", "head", "ports")
    )


def parse_valid_lines(lines: DataFrame, full_flags: bool = False) -> DataFrame:
    """The parsed lines of all dumps that describe a packet, whatever port their ``file_name`` names."""
    present = lines.filter(
        col("file_name").endswith(DUMP_SUFFIX) & col("line").isNotNull()
    )
    return filter_without_pushdown(
        parse_lines(present, full_flags), col("reason").isNull()
    )
