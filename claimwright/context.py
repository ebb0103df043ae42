"""Context shared by all steps of a run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class RunContext:
    """The reference time and environment of a job run.

    All rules and timestamps use ``as_of`` instead of the wall clock, so task retries and reruns
    produce the same rows.
    """

    as_of: datetime
    environment: str = "dev"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.astimezone(UTC).date()
