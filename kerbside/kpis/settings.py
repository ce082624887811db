"""Business settings for the scoreboard KPIs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum route duration in hours under the SLA, by route type.
STANDARD_SLA_HOURS = {"Same-Day": 6.5, "Prime": 8.0, "Standard": 9.0}


@dataclass(frozen=True)
class KpiSettings:
    """Settings for computing route KPIs.

    Attributes:
        sla_hours: Target duration by route type, looked up by exact string match.
        default_sla_hours: Target duration for unlisted or null route types.
        ping_seconds: The duration that one GPS ping represents.
        min_active_hours: Lower bound on the engine-on time used as the denominator of stops per hour.
    """

    sla_hours: Mapping[str, float] = field(default_factory=STANDARD_SLA_HOURS.copy)
    default_sla_hours: float = 8.0
    ping_seconds: int = 60
    min_active_hours: float = 0.1

    def __post_init__(self) -> None:
        if self.ping_seconds <= 0 or self.min_active_hours <= 0:
            raise ValueError("ping_seconds and min_active_hours must be positive")

    def target_hours(self) -> Column:
        """Return the target duration for a row's ``route_type``."""
        sla_cases = (
            F.when(F.col("route_type") == route_type, float(hours))
            for route_type, hours in self.sla_hours.items()
        )
        return F.coalesce(*sla_cases, F.lit(float(self.default_sla_hours)))


DEFAULT_SETTINGS = KpiSettings()
