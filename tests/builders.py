"""Helpers for building small test inputs and reading job outputs."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# 2024-03-01 00:00:00 UTC.
MARCH_FIRST = 1709251200

_TEXT, _TAGS = pa.string(), pa.list_(pa.string())
_SCHEMAS = {
    "action_log": {"line_no": pa.int64(), "day_id": _TEXT, "line": _TEXT},
    "daily_profiles": {"line_no": pa.int64(), "day_id": _TEXT, "line": _TEXT},
    "whole_profiles": {"line_no": pa.int64(), "line": _TEXT},
    "private_rules": {"line_no": pa.int64(), "line": _TEXT},
    "group_dict": {"line_no": pa.int64(), "line": _TEXT},
    "tag_lists": {"uid": _TEXT, "tags": _TEXT},
    "app_tags_incr": {"zuid": _TEXT, "tags": _TAGS, "day_id": _TEXT},
    "app_tags_whole": {
        "zuid": _TEXT,
        "tags": _TAGS,
        "updtime": pa.date32(),
        "credit": pa.int32(),
        "day_id": _TEXT,
    },
    "pc_tags_incr": {"uid": _TEXT, "tags": _TEXT, "day_id": _TEXT},
    "pc_tags_whole": {
        "uid": _TEXT,
        "tags": _TEXT,
        "updtime": pa.date32(),
        "day_id": _TEXT,
    },
    "serving_sites": {
        "line_no": pa.int64(),
        "serving_site": _TEXT,
        "channel": _TEXT,
        "partition_id": pa.int32(),
        "address": _TEXT,
    },
    "store_dump": {
        "line_no": pa.int64(),
        "serving_site": _TEXT,
        "partition_id": pa.int32(),
        "store_key": _TEXT,
        "store_value": _TEXT,
        "ttl_seconds": pa.int64(),
    },
}


def write_datasets(folder: Path, **datasets) -> str:
    """Write each dataset as Parquet. Pass lines as text or (day, text); ``line_no`` is added."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _SCHEMAS.items():
        rows = [
            row if isinstance(row, tuple) else (row,) for row in datasets.pop(name, [])
        ]
        if "line_no" in columns:
            rows = [(line_no, *row) for line_no, row in enumerate(rows, 1)]
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not datasets, f"unknown datasets {sorted(datasets)}"
    return str(folder)


def action(
    uid="ann", sid="shop", second=0, type=1, url="", ip="", is_new=0, **others
) -> str:
    """Build a log line timestamped ``second`` seconds after the start of March 2024 (UTC)."""
    fields = {"uid": uid, "sid": sid, "serverTime": MARCH_FIRST + second, "type": type}
    return json.dumps(
        {**fields, "url": url, "ip": ip, "isNew": is_new, "others": others}
    )


def tax(*entries) -> str:
    """Serialize (weight, id, advs) entries as JSON."""
    records = [
        {"w": weight, "id": rule_id, "advs": advs} for weight, rule_id, advs in entries
    ]
    return json.dumps({"tax": records}, separators=(",", ":"), ensure_ascii=False)


def profile(uid: str, *entries) -> str:
    """Build a profile line from (weight, id, advs) entries."""
    return "\x01".join(
        [uid, "\x03".join(str(entry[1]) for entry in entries), tax(*entries)]
    )


def setex(key: str, ttl_seconds: int, value: str) -> str:
    args = ["setex", key, str(ttl_seconds), value]
    return "*4" + "".join(f"\r\n${len(arg.encode())}\r\n{arg}" for arg in args) + "\r"


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_output_text(folder: Path) -> str:
    return "".join(
        gzip.decompress(path.read_bytes()).decode() for path in folder.glob("*.gz")
    )


def read_output_lines(folder: Path) -> list[str]:
    return sorted(read_output_text(folder).split("\n")[:-1])


def subfolders(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


def quarantine(spark, out_dir: Path):
    return spark.read.parquet(str(out_dir.parent / "_quarantine" / out_dir.name))


def read_report(out_dir: Path) -> dict:
    return json.loads(
        (out_dir.parent / "_reports" / out_dir.name / "report.json").read_text()
    )
