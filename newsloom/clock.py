"""Injectable clocks. Jobs take a clock as an argument so history can be replayed at any speed."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import count

from newsloom.settings import CYCLE_INTERVAL_S

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def make_stepping_clock(start: datetime, step_s: float = CYCLE_INTERVAL_S) -> Clock:
    """Create a clock that first returns ``start``, then advances ``step_s`` seconds per call."""
    counter = count()
    return lambda: start + timedelta(seconds=step_s * next(counter))


def time_range(
    start: datetime, end: datetime, step_s: float = CYCLE_INTERVAL_S
) -> list[datetime]:
    """Return evenly spaced timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    step = timedelta(seconds=step_s)
    return [start + step * i for i in range(-((start - end) // step))]
