"""Parse the capture switch, port and direction from file names of the form ``<switch>-eth<port>_<in|out>...``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    when,
)

CAPTURE_SUFFIXES = (".pcap", ".pcapng")
DUMP_SUFFIX = ".txt"


def has_suffix(col_name: str, suffixes: Sequence[str]) -> Column:
    """Check whether column ``col_name`` ends with any of ``suffixes`` (case-sensitive)."""
    return reduce(or_, (col(col_name).endswith(suffix) for suffix in suffixes))


def extract_port_number(col_name: str) -> Column:
    """Extract the port number (up to nine digits) between the first ``-`` and the next ``_``, or null if invalid."""
    after_switch = substr(col_name, instr(col_name, "-") + 1)
    port_text = replace(substring_index(after_switch, "_", 1), lit("eth"))
    return when(
        col(col_name).contains("-"),
        regexp_extract(port_text, r"\A[0-9]{1,9}\z", 0).try_cast("int"),
    )


def extract_switch_name(col_name: str) -> Column:
    """Extract the switch name, which is everything before the first ``-``."""
    return substring_index(col_name, "-", 1)


def extract_direction(col_name: str) -> Column:
    """``in`` if column ``name`` holds ``_in`` anywhere, as even ``s1-eth2_out_initial.pcap`` does, else ``out``."""
    return when(col(col_name).contains("_in"), "in").otherwise("out")
