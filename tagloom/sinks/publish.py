"""Staged overwrites that replace an output directory only after the new data is fully written.

An output ``parent/name`` is first written under ``parent/_staging/name`` and then renamed into
place. The previous output is backed up under ``parent/_replaced/name`` for rollback. Spark readers
ignore both directories because of their leading underscore. If a run is killed between the two
renames, the next run restores the previous output first.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tagloom.folders import Folder
from tagloom.sources.days import collect_distinct_days
from tagloom.workspace import unique_name


def check_no_overlap(out: Folder, input_paths: Iterable[str]) -> None:
    """Raise ValueError if writing ``out`` would overwrite or modify any input."""
    for path in input_paths:
        pattern = Folder(out.spark, path)
        if any(out.overlaps(source) for source in [pattern, *pattern.matches()]):
            raise ValueError(f"the output {out.path} overlaps the input {pattern.path}")


@contextmanager
def staged_overwrite(out: Folder) -> Iterator[Folder]:
    """Yield a staging directory that replaces ``out`` if the block succeeds."""
    restore_interrupted(out)
    run_id = unique_name()
    staging = out.beside("_staging") / run_id
    yield staging
    _swap_with_rollback(staging, out, out.beside("_replaced") / run_id)


@contextmanager
def staged_overwrite_days(out: Folder, covered: DataFrame) -> Iterator[Folder]:
    """Yield a staging directory whose day partitions replace the matching ones in ``out``.

    ``covered`` lists the days processed by the run, in a single column named after the partition
    column. If nothing was written for a covered day, its existing partition is removed. Other
    partitions are unchanged.
    """
    restore_interrupted(out)
    run_id = unique_name()
    staging = out.beside("_staging") / run_id
    backup = out.beside("_replaced") / run_id
    yield staging
    if not out.exists():
        staging.move_to(out)
        return
    (column,) = covered.columns
    staged_partitions = {
        name for name in staging.children() if name.startswith(f"{column}=")
    }
    empty_partitions = {
        f"{column}={day}" for day in collect_distinct_days(covered, column)
    } - staged_partitions
    for name in sorted(staged_partitions):
        _swap_with_rollback(staging / name, out / name, backup / name)
    for name in empty_partitions.intersection(out.children()):
        (out / name).move_to(backup / name)


def restore_interrupted(out: Folder) -> None:
    """Restore any data that the last run moved from ``out`` to backup but never replaced."""
    for run_id in out.beside("_replaced").children()[-1:]:
        staging = out.beside("_staging") / run_id
        backup = out.beside("_replaced") / run_id
        if not out.exists():
            if staging.exists():
                backup.move_to(out)
            continue
        for day in set(backup.children()) & set(staging.children()) - set(
            out.children()
        ):
            (backup / day).move_to(out / day)


def _swap_with_rollback(staging: Folder, target: Folder, backup: Folder) -> None:
    if not target.exists():
        staging.move_to(target)
        return
    target.move_to(backup)
    try:
        staging.move_to(target)
    except Exception:
        backup.move_to(target)
        raise
