"""RESP command encoding and shard assignment for the key-value stores."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, crc32, lit, octet_length, pmod


def command(name: str, *args: Column) -> Column:
    """Encode a command as a RESP array of bulk strings.

    The result ends in a bare CR. The newline appended by the text writer completes the final CRLF.
    """
    parts = [lit(f"*{len(args) + 1}\r\n${len(name)}\r\n{name}")]
    for arg in args:
        text = arg.cast("string")
        parts += [lit("\r\n$"), octet_length(text).cast("string"), lit("\r\n"), text]
    return concat(*parts, lit("\r"))


def set_command(key: Column, ttl_seconds: Column, value: Column) -> Column:
    return command("setex", key, ttl_seconds, value)


def delete_command(key: Column) -> Column:
    return command("del", key)


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return a key's shard: the CRC-32 of its UTF-8 bytes modulo ``num_shards``."""
    return pmod(crc32(key), lit(num_shards)).cast("int")
