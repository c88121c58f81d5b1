"""Run settings: one frozen object holding the job's rules and defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

UTC = timezone.utc

# The register's usual run date.
DEFAULT_AS_OF = datetime(2026, 6, 30, 12, 0, 0, tzinfo=UTC)

# Dealings recorded or settled before this instant are never considered.
DEALING_FLOOR = datetime(2011, 6, 1, 0, 0, 0, tzinfo=UTC)


def parse_instant(value: datetime | str) -> datetime:
    """Return an aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class RunSettings:
    """Rules of one reconciliation run.

    as_of fixes the run's clock: the look-back windows, the audit stamp of every update and the
    name of the reports all derive from it, so a rerun with the same as_of is reproducible.
    lookback_days=None removes the recency windows (a backfill over the whole history).
    """

    as_of: datetime = DEFAULT_AS_OF
    lookback_days: int | None = 90
    dealing_floor: datetime = DEALING_FLOOR
    auto_users: tuple[str, ...] = ("ADAPTER",)
    batch_size: int = 200
    # Unit type spellings accepted when the vocabulary has no entry for them.
    unit_aliases: tuple[tuple[str, str], ...] = (("U", "Unit"),)
    unit_default: str = "Unit"
    level_default: str = "Level"
    update_user: str = "PYTHON"
    private_party: str = "Private Party"

    def __post_init__(self):
        object.__setattr__(self, "as_of", parse_instant(self.as_of))
        object.__setattr__(self, "dealing_floor", parse_instant(self.dealing_floor))

    def with_(self, **changes) -> "RunSettings":
        return replace(self, **changes)

    @property
    def run_stamp(self) -> str:
        """YYYYMMDD_HHMMSS label of the run, in UTC."""
        return self.as_of.strftime("%Y%m%d_%H%M%S")
