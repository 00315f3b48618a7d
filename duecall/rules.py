"""Business rules that determine call eligibility."""

from dataclasses import dataclass
from datetime import datetime, timedelta

# Dialer limits: maximum phone columns per contact, and minimum digits including the area code.
MAX_PHONES = 20
MIN_PHONE_DIGITS = 10


@dataclass(frozen=True)
class Rules:
    """Run parameters. Jobs never filter rows by the system clock, so every run is reproducible.

    Attributes:
        as_of: Reference time of the run, as a local wall-clock time.
        open_status: Ledger status of an entry that is still unpaid.
        collectable_origins: Ledger origins of debts that may be collected.
        agreement_origin: Ledger origin of the instalments of a payment agreement.
        excluded_campaigns: Campaigns that are never dialed.
        reached_results: Interaction result codes indicating that the person was reached.
        pause_days: Number of days a person is suppressed after a successful call.
        aging_bounds: Inclusive upper bounds, in days overdue, of all aging buckets but the last.
    """

    as_of: datetime = datetime(2024, 1, 28, 12)
    open_status: int = 0
    collectable_origins: tuple[str, ...] = ("C", "I")
    agreement_origin: str = "A"
    excluded_campaigns: tuple[int, ...] = (
        12,
        16,
        20,
        35,
        38,
        42,
        44,
        47,
        48,
        49,
        64,
        65,
    )
    reached_results: tuple[int, ...] = (56, 57, 58, 59)
    pause_days: int = 7
    aging_bounds: tuple[int, ...] = (90, 180, 360, 720)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is a wall-clock time and must not carry a time zone"
            )
        if self.pause_days < 1:
            raise ValueError("pause_days must be at least 1")
        if not self.aging_bounds or list(self.aging_bounds) != sorted(
            set(self.aging_bounds)
        ):
            raise ValueError(
                "aging_bounds must be a strictly ascending, non-empty sequence"
            )

    @property
    def pause(self) -> timedelta:
        """The length of the suppression period after a successful call."""
        return timedelta(days=self.pause_days)

    @property
    def pause_cutoff(self) -> datetime:
        """The earliest timestamp of a successful call that still suppresses a person."""
        return self.as_of - self.pause


DEFAULT_RULES = Rules()
