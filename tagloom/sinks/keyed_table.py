"""A merge-on-read Parquet table with one row per key that supports upserts without a rewrite.

The table is partitioned by day or by a hash of the key. An upsert writes only the changed rows, as
a new part in each affected partition, and then commits a small version manifest that lists the
current parts. Readers take each key's row from the latest part that contains it. If a run fails
before committing its manifest, the previous version remains intact.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_first,
    expr,
    isnull,
    lag,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from tagloom.folders import Folder
from tagloom.operators.lookup import get_shuffle_partitions
from tagloom.sinks.bucketed import as_bucketed, save_bucketed
from tagloom.sources.days import ALL_DAYS, Days, partition_values
from tagloom.workspace import materialize, unique_name

TOMBSTONE_COLUMN = "_removed"
VERSIONS_DIR = "_versions"

# Rows are sorted by hash cell into small Parquet pages, so point lookups skip most of a file.
_NUM_CELLS = 1 << 14
_MAX_LOOKUP_CELLS = 1_000
_PAGE_ROWS = 1_000
_MIN_BUCKETS = 8
_METADATA_COLUMNS = (TOMBSTONE_COLUMN, "_version", "_cell")
# The directory name that Spark uses for null partition values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ByDay(NamedTuple):
    """Daily partition spec: column ``name`` and a SQL expression ``day`` derived from the key."""

    name: str
    day: str

    @classmethod
    def of_seconds(cls, column: str) -> "ByDay":
        return cls("day", f"date_from_unix_date(int({column} div 86400))")


class Bucketing(NamedTuple):
    """Spark bucketing on lookup column ``key``: ``per_partition`` buckets per shuffle partition."""

    key: str
    per_partition: int


class KeyedTable:
    """An upsertable table stored in ``folder``. Supports only one writer at a time.

    ``sought`` lists the key columns used for lookups and defaults to all of them. Without
    ``by_day``, a new table gets one hash bucket per shuffle partition. When a partition exceeds
    ``max_parts`` parts, its newest parts are compacted. With ``inserts_only``, the caller
    guarantees that no key is written twice, so reads skip deduplication.

    In a table created with ``bucketing``, a single task reads, merges and writes each bucket.
    Existing rows are not shuffled unless the shuffle partition count has increased since creation.

    Files written and later superseded by this instance are deleted after ``retained_versions``
    more versions. Files from earlier runs are not deleted, only listed by ``unused``.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        by_day: ByDay | None = None,
        sought: Sequence[str] = (),
        inserts_only: bool = False,
        max_parts: int = 16,
        retained_versions: int = 60,
        bucketing: Bucketing | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.by_day = by_day
        self.inserts_only = inserts_only
        self.max_parts = max_parts
        self.retained_versions = retained_versions
        self.bucketing = bucketing
        self._cell = f"int(pmod(xxhash64({', '.join(sought or keys)}), {_NUM_CELLS}))"
        self._notes = folder / VERSIONS_DIR
        manifests = [name for name in self._notes.children() if name.endswith(".json")]
        self._version = {"number": 0, "partitions": {}, "progress": {}}
        if manifests:
            self._version = json.loads(self._notes.read_note(manifests[-1]))
        elif bucketing and not by_day:
            self._version["bucketed_by"] = bucketing.key
        self._bucketed_by = self._version.get("bucketed_by")
        self._written: dict[str, Folder] = {}
        self._superseded: deque[list[Folder]] = deque()

    @property
    def exists(self) -> bool:
        return self._version["number"] > 0

    @property
    def progress(self) -> Mapping:
        """Progress metadata committed with the current version, e.g. the days already applied."""
        return self._version["progress"]

    def tasks_for(self, changes: DataFrame) -> int:
        """Return how many partitions to split ``changes`` into, by bucket key, for ``merge``."""
        return max(self._buckets(changes), self._width(changes))

    def read(
        self, among: DataFrame | None = None, days: Days | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among`` on its key columns.

        ``among`` is evaluated twice and must contain the lookup columns. For a day-partitioned
        table it must also contain the columns that determine the day, unless ``days`` is given.
        All other partitions are pruned.
        """
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        partitions = {
            value: list(parts)
            for value, parts in self._version["partitions"].items()
            if value in (days or ALL_DAYS)
        }
        if among is None:
            df = self._all_of(partitions.values())
        else:
            df = self._matching(among, partitions, narrowed=days is not None)
            join_keys = [name for name in self.keys if name in among.columns]
            df = self._newest(
                df.join(among, join_keys, "left_semi").select(*df.columns)
            )
        return df.filter(~col(TOMBSTONE_COLUMN)).drop(*_METADATA_COLUMNS)

    def upsert(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Upsert ``df``, which must have one row per key, and commit ``progress`` atomically.

        A row whose optional ``_removed`` column is true is a tombstone that deletes its key.
        """
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        next_version = self._version["number"] + 1
        df = df.selectExpr("*", f"{next_version} AS _version", f"{self._cell} AS _cell")
        if not self.exists:
            self._version |= {
                "schema": df.schema.jsonValue(),
                "buckets": self._buckets(df),
            }
        self._publish(df, set(), self.progress if progress is None else progress)
        self._fold()

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Mapping | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Combine ``changes`` with the existing rows for the same keys and upsert the result.

        ``combine`` must reduce rows in the table's schema to one per key. The changes are
        materialized to extract their keys, unless the caller provides the keys as ``among``.
        """
        if self.exists:
            if among is None:
                changes = materialize(changes)
                among = changes.select(*self.keys).distinct()
            changes = self._with_stored(changes, among)
        self.upsert(combine(changes), progress)

    def unused(self) -> list[Folder]:
        """List parts and manifests no retained version references. Do not call during a write."""
        manifests = [name for name in self._notes.children() if name.endswith(".json")]
        retained = manifests[-self.retained_versions - 1 :]
        referenced = {
            path
            for n in retained
            for path in _referenced_paths(json.loads(self._notes.read_note(n)))
        }
        subdirs = self.folder.children()
        all_paths = [
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in (self.folder / subdir).children()
        ]
        return [self.folder / path for path in all_paths if path not in referenced]

    def _width(self, df: DataFrame) -> int:
        return get_shuffle_partitions(df) * (
            self.bucketing.per_partition if self.bucketing else 1
        )

    def _buckets(self, df: DataFrame) -> int:
        return self._version.get("buckets") or min(
            max(self._width(df), _MIN_BUCKETS), _NUM_CELLS
        )

    def _stay_in_buckets(self, df: DataFrame) -> bool:
        """Return whether to run one task per bucket.

        A table with too few buckets is shuffled instead, to keep tasks small.
        """
        return bool(self._bucketed_by) and self._buckets(df) == self.tasks_for(df)

    def _partition(self) -> str:
        if self.by_day:
            partition_expr = self.by_day.day
        elif self._bucketed_by:
            partition_expr = (
                f"pmod(hash({self._bucketed_by}), {self._version['buckets']})"
            )
        else:
            partition_expr = f"{self._cell} % {self._version['buckets']}"
        return f"coalesce(string({partition_expr}), '{_NULL_DAY_PARTITION}')"

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType.fromJson(self._version["schema"])
        )
        df = reader.parquet(*[(self.folder / part).path for part in parts])
        if self._stay_in_buckets(df):
            return as_bucketed(df, self._bucketed_by, self._buckets(df))
        return df

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.inserts_only:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _all_of(self, partitions: Iterable[list[str]]) -> DataFrame:
        """Return the latest row per key in the given partitions.

        If ranking requires a shuffle, each partition's base part (its first and largest) skips it.
        """
        base_df = self._scan(parts[0] for parts in partitions)
        if not (delta_parts := [part for parts in partitions for part in parts[1:]]):
            return base_df
        if self._stay_in_buckets(base_df):
            return self._newest(
                self._scan(part for parts in partitions for part in parts)
            )
        delta_df = self._scan(delta_parts)
        if not self.inserts_only:
            base_df = base_df.join(delta_df.select(*self.keys), self.keys, "left_anti")
        return self._newest(delta_df).unionByName(base_df)

    def _matching(
        self, among: DataFrame, partitions: dict, narrowed: bool
    ) -> DataFrame:
        """Scan all row versions in the partitions and cells that may hold the keys in ``among``."""
        partition_expr = "string(NULL)" if narrowed else self._partition()
        locations_df = among.selectExpr(
            f"stack(2, {partition_expr}, NULL, NULL, {self._cell})"
        )
        values, cells = (
            locations_df.distinct()
            .agg(*map(collect_list, locations_df.columns))
            .first()
        )
        partitions_to_scan = partitions if narrowed else partitions.keys() & values
        df = self._scan(
            part for value in partitions_to_scan for part in partitions[value]
        )
        if len(cells) <= _MAX_LOOKUP_CELLS:
            df = df.filter(f"_cell IN ({', '.join(map(str, cells)) or 'NULL'})")
        return df

    def _with_stored(self, changes: DataFrame, among: DataFrame) -> DataFrame:
        """Union ``changes`` with the current row for each changed key."""
        if not self.bucketing:
            return changes.unionByName(self.read(among))
        existing_df = self._matching(among, self._version["partitions"], narrowed=False)
        # Spark skips this shuffle when the scan is already bucketed to match.
        existing_df = existing_df.repartition(
            self.tasks_for(changes), self.bucketing.key
        )
        combined_df = changes.unionByName(existing_df, allowMissingColumns=True)
        # Changes have a null version and sort first, so a key's current row directly follows one.
        is_change = isnull("_version")
        newest_first = Window.partitionBy(*self.keys).orderBy(
            desc_nulls_first("_version")
        )
        is_current = lag(is_change).over(newest_first) & ~col(TOMBSTONE_COLUMN)
        filtered_df = combined_df.withColumn("_wanted", is_change | is_current).filter(
            "_wanted"
        )
        return filtered_df.select(*changes.columns)

    def _fold(self) -> None:
        """Compact the newest parts of each partition that exceeds ``max_parts``.

        The next older part is included as long as it is no larger than the newer parts combined.
        """
        parts_to_compact, fully_compacted = set(), []
        for value, parts in self._version["partitions"].items():
            if len(parts) <= self.max_parts:
                continue
            older = list(parts)
            newer = [older.pop(), older.pop()]
            while older and parts[older[-1]] <= sum(parts[part] for part in newer):
                newer.append(older.pop())
            parts_to_compact.update(newer)
            if not older:
                fully_compacted.append(value)
        if parts_to_compact:
            # A tombstone must be retained while an older part may still contain its key.
            is_obsolete_tombstone = col(TOMBSTONE_COLUMN) & expr(
                self._partition()
            ).isin(fully_compacted)
            self._publish(
                self._newest(self._scan(parts_to_compact)).filter(
                    ~is_obsolete_tombstone
                ),
                parts_to_compact,
                self.progress,
            )

    def _publish(
        self, df: DataFrame, replaced_parts: set[str], progress: Mapping
    ) -> None:
        next_version = self._version["number"] + 1
        part_name = f"part-{next_version:010d}-{unique_name()}"
        partitions = {
            value: retained_parts
            for value, parts in self._version["partitions"].items()
            if (
                retained_parts := {
                    part: size
                    for part, size in parts.items()
                    if part not in replaced_parts
                }
            )
        }
        for value, part in self._write_parts(df, part_name).items():
            partitions.setdefault(value, {})[part] = (
                (self.folder / part).contents().bytes
            )
        updates = {
            "number": next_version,
            "partitions": partitions,
            "progress": dict(progress),
        }
        previous_paths = _referenced_paths(self._version)
        manifest = self._version | updates
        self._notes.write_note(f"{part_name}.draft", json.dumps(manifest))
        (self._notes / f"{part_name}.draft").move_to(
            self.folder / _manifest_path(manifest)
        )
        self._version = manifest
        self._written |= {
            path: self.folder / path
            for path in _referenced_paths(manifest) - previous_paths
        }
        self._expire(self._written.keys() - _referenced_paths(manifest))

    def _write_parts(self, df: DataFrame, part_name: str) -> dict[str, str]:
        staging = self.folder / "_staging" / part_name
        output_df = df.withColumn("_partition", expr(self._partition()))
        if self._stay_in_buckets(df):
            repartitioned_df = output_df.repartition(
                self._buckets(df), self._bucketed_by
            )
        else:
            repartitioned_df = output_df.hint("rebalance", "_partition")
        writer = repartitioned_df.sortWithinPartitions(
            "_partition", "_cell"
        ).write.partitionBy("_partition")
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        if self._bucketed_by:
            writer = writer.bucketBy(self._buckets(df), self._bucketed_by).sortBy(
                "_cell"
            )
            save_bucketed(writer, staging)
        else:
            writer.parquet(staging.path)
        parts = {}
        for value in partition_values(staging, "_partition"):
            parts[value] = (
                f"{self.by_day.name if self.by_day else 'bucket'}={value}/{part_name}"
            )
            (staging / f"_partition={value}").move_to(self.folder / parts[value])
        staging.discard()
        return parts

    def _expire(self, superseded_paths: set[str]) -> None:
        self._superseded.append([self._written.pop(path) for path in superseded_paths])
        while len(self._superseded) > self.retained_versions:
            for expired in self._superseded.popleft():
                expired.discard()


def _manifest_path(manifest: dict) -> str:
    return f"{VERSIONS_DIR}/{manifest['number']:010d}.json"


def _referenced_paths(manifest: dict) -> set[str]:
    return {
        _manifest_path(manifest),
        *(part for parts in manifest["partitions"].values() for part in parts),
    }
