"""Find expired files from earlier runs. Deleting them is left to the operator."""

from collections.abc import Iterator

from tagloom.folders import Folder
from tagloom.sinks.keyed_table import VERSIONS_DIR, KeyedTable


def find_expired_paths(root: Folder, retained_versions: int = 1) -> Iterator[Folder]:
    """Yield the paths under ``root`` that are safe to delete while no job is writing there.

    These are staging data from failed runs, all but the latest ``retained_versions`` backups of
    each output, and keyed table parts that are more than ``retained_versions`` versions stale.
    """
    if retained_versions < 0:
        raise ValueError("keep must not be negative")
    subdirs = root.subfolders()
    if VERSIONS_DIR in subdirs:
        yield from KeyedTable(root, [], retained_versions=retained_versions).unused()
        return
    for subdir in subdirs:
        if subdir not in ("_staging", "_replaced"):
            yield from find_expired_paths(root / subdir, retained_versions)
            continue
        for output in (root / subdir).children():
            # If an output is missing, the next run needs its staging and backup data for recovery.
            if (root / output).exists():
                run_ids = (root / subdir / output).children()[::-1]
                num_retained = retained_versions if subdir == "_replaced" else 0
                yield from (
                    root / subdir / output / run_id for run_id in run_ids[num_retained:]
                )
