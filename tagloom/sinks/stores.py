"""Rate-limited transfer of unmodified shard files from the executors to a serving site.

Every command overwrites its key, so resending a file after a failure or executor loss is safe.
"""

import gzip
import io
import socket
import sys
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 64 * 1024

Address = tuple[str, int]


@dataclass(frozen=True)
class TransferPolicy:
    """Per-site rate limit, number of parallel streams that share it, and retry settings."""

    kib_per_second: float = 10_000
    streams: int = 2
    attempts: int = 3
    pause_seconds: float = 30.0

    def __post_init__(self):
        if (
            min(self.kib_per_second, self.streams, self.attempts) <= 0
            or self.pause_seconds < 0
        ):
            raise ValueError(f"{self} cannot transfer anything")


DEFAULT_TRANSFER = TransferPolicy()


class ShardFile(NamedTuple):
    file: str
    mode: str
    channel: str
    partition_id: int
    records: int
    content: bytes


# Sends one file at the given rate in bytes per second; raises OSError on failure.
Sender = Callable[[ShardFile, float], None]


@dataclass(frozen=True)
class InboxSite:
    """A site that loads its own stores from an inbox directory that the cluster can write to.

    It receives the (channel, shard) pairs in ``shards``, or all shards if ``shards`` is None.
    """

    name: str
    inbox: str
    shards: Collection[tuple[str, int]] | None = None

    def takes(self, channel: str, shard: int) -> bool:
        return self.shards is None or (channel, shard) in self.shards


@dataclass(frozen=True)
class StoreSite:
    """A site whose stores the cluster loads directly, via a host and port per channel and shard."""

    name: str
    stores: Mapping[str, Mapping[int, Address]]
    timeout_seconds: float = 60.0

    def takes(self, channel: str, shard: int) -> bool:
        return shard in self.stores.get(channel, {})

    def connect(self, address: Address) -> BinaryIO:
        """Open a stream to one store. Override this to add TLS or authentication."""
        with socket.create_connection(
            tuple(address), self.timeout_seconds
        ) as connection:
            return connection.makefile("rwb")

    def load(self, shard_file: ShardFile, bytes_per_second: float) -> None:
        """Pipeline the file's commands to its store and wait until all are acknowledged."""
        commands = gzip.GzipFile(fileobj=io.BytesIO(shard_file.content))
        with self.connect(
            self.stores[shard_file.channel][shard_file.partition_id]
        ) as connection:
            _copy_throttled(commands, connection, bytes_per_second)
            connection.flush()
            ack_count = 0
            while ack_count < shard_file.records:
                replies = connection.read1(_CHUNK_BYTES)
                # Only error replies contain a minus sign; the others are OK or a count.
                if not replies or b"-" in replies:
                    error_message = replies.partition(b"-")[2].partition(b"\r")[0]
                    raise ConnectionError(f"the store answered {error_message!r}")
                ack_count += replies.count(b"\n")


Site = InboxSite | StoreSite


def copier_to(folders: Mapping[tuple[str, str], str]) -> Sender:
    """Return a sender that copies each file under the destination URI for its mode and channel."""
    return partial(_copy_file, folders=folders)


def send_files(
    files_df: DataFrame, sender: Sender, policy: TransferPolicy
) -> DataFrame:
    """Lazily make one send attempt, returning a row per ``file`` with its ``error``, if any.

    After a failure, a task skips its remaining files until the next attempt, so an unreachable site
    costs only one timeout per task.
    """
    send_partition = partial(
        _send, sender=sender, rate=1024 * policy.kib_per_second / policy.streams
    )
    coalesced_df = files_df.select(*ShardFile._fields).coalesce(policy.streams)
    return coalesced_df.mapInArrow(send_partition, "file string, error string")


def _send(
    batches: Iterator[pa.RecordBatch], sender: Sender, rate: float
) -> Iterator[pa.RecordBatch]:
    error = None
    for batch in batches:
        errors = []
        for row in batch.to_pylist():
            try:
                if error is None:
                    sender(ShardFile(**row), rate)
            except OSError as exc:
                error = repr(exc)
            errors.append(error)
        yield pa.record_batch(
            {"file": batch["file"], "error": pa.array(errors, pa.string())}
        )


def _copy_file(
    shard_file: ShardFile,
    bytes_per_second: float,
    folders: Mapping[tuple[str, str], str],
) -> None:
    fs, root = FileSystem.from_uri(folders[shard_file.mode, shard_file.channel])
    shard_dir = f"{root}/partition_id={shard_file.partition_id}"
    temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
    fs.create_dir(shard_dir)
    try:
        with fs.open_output_stream(temp_path, compression=None) as stream:
            _copy_throttled(io.BytesIO(shard_file.content), stream, bytes_per_second)
    except OSError:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{shard_dir}/{shard_file.file.rpartition('/')[2]}")


def _copy_throttled(
    source: BinaryIO, target: BinaryIO, bytes_per_second: float
) -> None:
    while chunk := source.read(_CHUNK_BYTES):
        next_write_time = time.monotonic() + len(chunk) / bytes_per_second
        target.write(chunk)
        time.sleep(max(next_write_time - time.monotonic(), 0))
