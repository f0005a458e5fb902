"""Settings shared by several jobs, with the service's defaults."""

from dataclasses import dataclass

# Importance ranges from 1 to 10; an article at or above the threshold is an alert.
MIN_IMPORTANCE = 1
MAX_IMPORTANCE = 10
ALERT_THRESHOLD = 7

CYCLE_INTERVAL_S = 300

# After three missed cycles, the scheduler is considered stale and an unscored article overdue.
STALE_AFTER_MIN = 15


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts, timeout and exponential backoff for a network call."""

    attempts: int = 4
    timeout_s: float = 10
    first_wait_s: int = 1
    longest_wait_s: int = 30

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a call needs at least one attempt")

    def waits(self) -> list[int]:
        """Return the delay in seconds before each attempt: 0, then capped exponential backoff."""
        delays = (self.first_wait_s * 2**retry for retry in range(self.attempts - 1))
        return [0, *(min(delay, self.longest_wait_s) for delay in delays)]


@dataclass(frozen=True)
class EnrichmentLimits:
    """Budget and rate limits for a cycle's model calls.

    A batch of ``paced_together`` articles is sent every ``pace_s`` seconds, which sets a
    cluster-wide rate. Quota exhaustion is detected between batches, even when ``pace_s`` is 0.
    """

    cycle_cap: int = 10
    daily_budget: int = 200
    pace_s: float = 13.0
    paced_together: int = 1

    def __post_init__(self) -> None:
        if min(self.cycle_cap, self.daily_budget, self.pace_s) < 0:
            raise ValueError("cap, budget and pace cannot be negative")
        if self.paced_together < 1:
            raise ValueError("at least one article must be sent at a time")
