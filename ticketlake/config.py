"""Business policy shared by every job: SLA targets, priorities and the clock."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Rules that turn raw tickets into measured tickets.

    sla_hours: resolution target in hours per priority, most severe first.
    default_priority: priority given to any value that is not exactly a key
        of sla_hours.
    closed_statuses: statuses that count as closed when a close time parsed.
    as_of: the date ages are measured against; None means today in UTC.
    """

    # SLA resolution targets in hours per priority, most severe first.
    sla_hours: tuple[tuple[str, int], ...] = (
        ("Critical", 4),
        ("High", 8),
        ("Medium", 24),
        ("Low", 72),
    )
    default_priority: str = "Medium"
    closed_statuses: tuple[str, ...] = ("Closed", "Resolved")
    open_status: str = "Open"
    non_compliant_status: str = "Non-compliant"
    as_of: _dt.date | None = None

    @property
    def priorities(self) -> list[str]:
        return [p for p, _ in self.sla_hours]

    def as_of_date(self) -> _dt.date:
        if self.as_of is not None:
            return self.as_of
        return _dt.datetime.now(_dt.timezone.utc).date()

    def with_as_of(self, as_of: _dt.date | str | None) -> "Policy":
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        return Policy(
            sla_hours=self.sla_hours,
            default_priority=self.default_priority,
            closed_statuses=self.closed_statuses,
            open_status=self.open_status,
            non_compliant_status=self.non_compliant_status,
            as_of=as_of,
        )


DEFAULT_POLICY = Policy()
