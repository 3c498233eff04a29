"""Business dates and production limits, used as defaults for job parameters."""

import re
from datetime import date, timedelta

# The last day aggregated into the stored whole profile, and the day of the latest daily profile.
WHOLE_PROFILE_DAY = "2024-02-15"
LAST_PROFILE_DAY = "2024-02-29"

# The first day whose log is not yet part of any profile.
NIGHTLY_DAY = "2024-03-01"

# The two latest weekly tag snapshots, and the last day of tag increments.
PREVIOUS_SNAPSHOT_DAY = "2024-03-03"
SNAPSHOT_DAY = "2024-03-10"
LAST_INCREMENT_DAY = "2024-03-14"

# Maximum number of files per profile directory.
DAILY_FILES = 50
WHOLE_FILES = 60
INCREMENT_FILES = 40

SECONDS_PER_DAY = 86_400
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(day: str) -> date:
    """Parse a ``yyyy-MM-dd`` date; raise ValueError for other formats or invalid dates."""
    if not isinstance(day, str) or not re.fullmatch(DAY_PATTERN, day):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


def shift_day(day: str, offset_days: int) -> str:
    """Return the date ``offset_days`` days after ``day``."""
    return (parse_day(day) + timedelta(days=offset_days)).isoformat()
