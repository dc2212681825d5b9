"""Sequentially numbered commit log that tracks the folders in a store.

Each commit is a full snapshot of the store's metadata, so readers never see a partial write. Writers use optimistic
concurrency control: they stage their folders, then write the next commit number. If another writer has already
taken that number, they either retry on top of that commit or abort.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from hopscope.sources.storage import (
    exists,
    read_record,
    list_record_numbers,
    write_record,
)


class ConcurrentWrite(RuntimeError):
    """Raised when another job modified the store first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """Snapshot of a store's metadata at one commit.

    ``network`` maps each network table to its folders, ``loads`` maps each load to its folder, and ``history`` lists
    the traffic history folders. ``added`` is the load added by this commit, if any. ``highest_id`` is the high-water
    mark of stored and reserved ids. Compaction has removed rows replaced by loads up to ``horizon``, so consumers
    behind that load cannot catch up incrementally. ``superseded`` lists folders that are no longer read.
    """

    number: int = 0
    network: Mapping[str, Sequence[str]] = field(default_factory=dict)
    loads: Mapping[int, str] = field(default_factory=dict)
    added: int | None = None
    highest_id: int = 0
    options: Mapping[str, object] | None = None
    history: Sequence[str] = ()
    horizon: int = 0
    superseded: Sequence[str] = ()

    @property
    def last_load(self) -> int:
        """The latest load number, or 0 if the store is empty."""
        return max(self.loads, default=0)


def _find_latest_commit_number(spark: SparkSession, log_dir: str) -> int:
    """Find the latest commit number by exponential search.

    A watcher commits on every batch, so the log can grow large. Commit numbers are contiguous, so searching a million
    takes about forty lookups. Falls back to a full listing only if the oldest commits have been deleted.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{log_dir}/{number}.json")

    if is_missing(1):
        return max(list_record_numbers(spark, log_dir), default=0)
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_commit(spark: SparkSession, log_dir: str, number: int | None = None) -> Commit:
    """Read the commit with the given ``number``, defaulting to the latest."""
    number = number or _find_latest_commit_number(spark, log_dir)
    if not number:
        return Commit()
    record = read_record(spark, log_dir, number)
    return Commit(
        **record
        | {
            "loads": {
                int(load_number): folder
                for load_number, folder in record["loads"].items()
            }
        }
    )


def add_commit(
    spark: SparkSession,
    log_dir: str,
    base: Commit,
    update_fn: Callable[[Commit], Commit],
) -> Commit:
    """Commit ``update_fn(base)``, retrying against the latest commit on conflict. ``update_fn`` may raise to abort."""
    while True:
        commit = update_fn(replace(base, number=base.number + 1, added=None))
        with suppress(FileExistsError):
            write_record(spark, log_dir, commit.number, asdict(commit))
            return commit
        base = read_commit(spark, log_dir)


def reserve_ids(spark: SparkSession, log_dir: str, count: int) -> range:
    """Reserve ``count`` packet ids exclusively for one load. Unused ids only leave a gap in the sequence."""
    base = read_commit(spark, log_dir)
    commit = add_commit(
        spark,
        log_dir,
        base,
        lambda latest: replace(latest, highest_id=latest.highest_id + count),
    )
    return range(commit.highest_id - count + 1, commit.highest_id + 1)
