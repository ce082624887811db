"""Per-fleet KPI settings and alert thresholds, loaded from a JSON file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

from kerbside.alerts.routes import ROUTE_RULES, RouteRule
from kerbside.alerts.suppliers import SUPPLIER_RULES
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.rules import ThresholdRule, override_thresholds

_SECTIONS = ("kpis", "route_thresholds", "supplier_thresholds")


@dataclass(frozen=True)
class Config:
    """KPI settings and alert rules for a run."""

    kpis: KpiSettings = DEFAULT_SETTINGS
    route_rules: tuple[RouteRule, ...] = ROUTE_RULES
    supplier_rules: tuple[ThresholdRule, ...] = SUPPLIER_RULES

    @classmethod
    def from_file(cls, path: str | Traversable) -> Config:
        """Load overrides of the defaults from a JSON file. Unknown keys raise an error to catch typos."""
        sections = json.loads(
            (Path(path) if isinstance(path, str) else path).read_text(encoding="utf-8")
        )
        unknown_sections = sorted(set(sections) - set(_SECTIONS))
        if unknown_sections:
            raise ValueError(
                f"{path} has unknown sections {unknown_sections}; known are {list(_SECTIONS)}"
            )
        kpis, route_thresholds, supplier_thresholds = (
            sections.get(name, {}) for name in _SECTIONS
        )
        return cls(
            KpiSettings(**kpis),
            override_thresholds(ROUTE_RULES, route_thresholds),
            override_thresholds(SUPPLIER_RULES, supplier_thresholds),
        )

    def threshold(self, kpi: str) -> float:
        """Return the threshold of the route rule for ``kpi``."""
        return next(rule.threshold for rule in self.route_rules if rule.kpi == kpi)


DEFAULT_CONFIG = Config()
# Config for a fleet with custom SLAs and thresholds, a Bulky tier and a five-minute ping interval.
FIVE_MINUTE_FLEET_CONFIG = Config.from_file(
    files("kerbside") / "five_minute_fleet.json"
)
