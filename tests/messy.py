"""Generate a small synthetic delivery network with dirty data: nulls, ties, duplicates, hot keys and edge-case strings.

The corrupted names and CSV lines below are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from kerbside.sources.schemas import FEEDS, SUPPLIER_RATES

# 02:30 does not exist in New York on the first date (DST gap). The other dates straddle the jobs' cutoff dates.
_DAYS = [date(2025, 3, day) for day in (9, 10, 11, 12, 13, 17, 23, 25)] + [
    date(2025, 4, day) for day in (1, 2, 8)
]
_EDGE_CASE_STRINGS = [
    "",
    "NA",
    " S1",
    "s1\N{NO-BREAK SPACE}",
    'a,"b"\\',
    "two\r\nlines\nor\rthree",
    "#物流",
    "😀",
    "\uffee",
]
_EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (91.0, 181.0),
    (math.nan, 1.0),
    (math.inf, 0.0),
    (None, None),
    (-90.0, 12.0),
    (-0.0, 5.0),
]
_STATION_POSITIONS = {
    "S1": (51.5, -0.004),
    "S2": (51.503, 0.002),
    "S3": (-17.0, 179.998),
    "S4": (89.998, 40.0),
}
_INVALID_FIELDS = [
    "2025-02-30 10:00:00",
    "2025-03-09 24:00:00",
    "2025-3-9",
    "1d",
    " 1",
    "3e9",
    "true",
    '"open',
    'in"side',
]
_VALID_FIELDS = [
    "",
    '"NULL"',
    "nan",
    "-1.9",
    "True",
    "1e2",
    ".5",
    "2024-05",
    '"a,""b"""',
    "2025-03-09T02:30:00",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table. The output is deterministic for a given seed."""
    return _NetworkGenerator(random.Random(seed)).tables()


class _NetworkGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.plans = [self._plan(index) for index in range(60)]

    def tables(self) -> dict[str, list[dict]]:
        pings = self._spoil([ping for plan in self.plans for ping in self._pings(plan)])
        for seq, ping in zip(
            self.rng.sample(range(-50, 10 * len(pings)), len(pings)), pings
        ):
            ping["seq"] = seq
        revised_plans = [
            self._replan(self.rng.choice(self.plans[:8])) for _ in range(40)
        ]
        tables = {
            "delivery_orders": self._spoil(
                [self._order(self.rng.choice(self.plans)) for _ in range(600)]
            ),
            "routes": self._spoil(self.plans[:55] + revised_plans),
            "gps_logs": pings,
            "defects": self._spoil([self._defect() for _ in range(90)]),
            "supplier_kpis": self._spoil([self._supplier_month() for _ in range(250)]),
        }
        files = [
            self._file(feed, rows)
            for feed, rows in zip(FEEDS, tables.values())
            for _ in range(7)
        ]
        files += [{**file, "received_at": self._moment()} for file in files[::4]]
        files += [
            {"feed": feed, "body": body, "received_at": self._moment()}
            for feed in ("gps", "", None, "../fuel")
            for body in (None, None, "", "\ufeff\r\n\n", "a,b\n1,2", '"route_id\n1')
        ]
        return {
            **tables,
            "inbox_files": [
                {**file, "file_id": file_id} for file_id, file in enumerate(files)
            ],
            "stations": self._stations(),
            "alert_rules": self._rules(),
        }

    def _moment(self) -> datetime:
        return datetime.combine(
            self.rng.choice(_DAYS), datetime.min.time()
        ) + self._minutes(0, 120, 150, 360, 1380)

    def _minutes(self, *choices: float) -> timedelta:
        return timedelta(minutes=self.rng.choice(choices))

    def _delay(self) -> timedelta:
        return self._minutes(
            0, 1, 1, 1, 1, 1, 120, 121, 1440, 4320, 4321, 20160, 30000, -45000
        )

    def _plan(self, index: int) -> dict:
        start = self._moment()
        return {
            "route_id": "R-UNASSIGNED" if index % 4 == 0 else f"R-{index}",
            "route_date": start.date(),
            "driver_id": self.rng.choice(["D-0"] * 6 + [f"D-{n}" for n in range(12)]),
            "planned_start": start,
            "planned_end": start
            + self._minutes(-30, 0, 120, 360, 360, 480, 480, 20000),
            "planned_km": self.rng.choice([0.0, 3.7, 12.1, 48.3, math.nan]),
            "route_type": self.rng.choice(
                ["Same-Day", "Prime", "Prime", "Standard", "Bulky"]
            ),
            "station_id": self.rng.choice(["S1", "S1", *_STATION_POSITIONS]),
            "region": self.rng.choice(["North", "NA"]),
            "carrier_id": self.rng.choice(["C1", "C2", None]),
            "received_at": start + self._delay(),
        }

    def _replan(self, plan: dict) -> dict:
        return {
            **plan,
            "planned_km": self.rng.choice([plan["planned_km"], 20.13791]),
            "received_at": self._moment(),
        }

    def _pings(self, plan: dict) -> list[dict]:
        (lat, lon), ts, idle_flag, pings = (
            _STATION_POSITIONS[plan["station_id"]],
            plan["planned_start"],
            0,
            [],
        )
        for _ in range(self.rng.choice([0, 1, 30, 60, 60])):
            ts += self._minutes(0, 0.0041, 1, 1, 1, 2, 5, 5, 10, 15, 15.01, 25)
            idle_flag ^= self.rng.random() < 0.25
            if not idle_flag:
                lat -= self.rng.choice([0, 0.001, 0.004])
                lon = (lon + self.rng.choice([0, 0.004]) + 180) % 360 - 180
            position = (
                self.rng.choice(_EDGE_CASE_POSITIONS)
                if self.rng.random() < 0.04
                else (lat, lon)
            )
            pings.append(
                {
                    "route_id": plan["route_id"],
                    "ts": ts,
                    **dict(zip(("lat", "lon"), position)),
                    "speed_kmh": self.rng.choice(
                        [0.0, 12.5, 31.0, -1.0, math.nan, math.inf]
                    ),
                    "idle_flag": idle_flag,
                    "engine_on": self.rng.choice([1] * 8 + [0, 2]),
                    "received_at": ts + self._delay(),
                }
            )
        return pings

    def _order_id(self) -> str:
        return f"O-{max(0, self.rng.randrange(-60, 400))}"

    def _order(self, plan: dict) -> dict:
        promised_at = plan["planned_start"] + self._minutes(30, 60, 90, 120, 180, 240)
        return {
            "order_id": self._order_id(),
            **{
                column: plan[column]
                for column in ("route_id", "station_id", "region", "carrier_id")
            },
            "promised_at": promised_at,
            "delivered_at": promised_at
            + self._minutes(-61, -60, -20, -7.5, -3, 0, 0, 1e-6, 15, 60, 1440, 1441),
            "first_attempt": self.rng.choice([1, 1, 1, 1, 0, 2, -1]),
            "received_at": promised_at + self._delay(),
        }

    def _defect(self) -> dict:
        created_at = self._moment()
        return {
            "order_id": self._order_id(),
            "defect_type": self.rng.choice(
                ["NDR", "late", " LATE\N{NO-BREAK SPACE}", "\tlate", "damaged", "lost"]
            ),
            "created_at": created_at,
            "resolved_at": self.rng.choice(
                [None, created_at + self._minutes(-1, 0, 1439, 1440, 9000)]
            ),
            "received_at": created_at + self._delay(),
        }

    def _supplier_month(self) -> dict:
        rates = [0.95, 0.02, 0.03, 0.9, 0.5, 0.0, -0.0, -0.01, 97.0, 1e-7, math.nan]
        return {
            "supplier": self.rng.choice(["A", "A", "B", *_EDGE_CASE_STRINGS]),
            "month": date(
                self.rng.choice([2023, 2024]),
                self.rng.choice([1, 1, 2, 11, 12]),
                self.rng.choice([1, 15]),
            ),
            **{rate: self.rng.choice(rates) for rate in SUPPLIER_RATES},
            "received_at": self._moment(),
        }

    def _spoil(self, rows: list[dict]) -> list[dict]:
        """Null out or corrupt random values, add exact and late-arriving duplicates, and shuffle the rows."""
        corrupted = [
            {column: self._spoil_value(column, value) for column, value in row.items()}
            for row in rows
        ]
        duplicates = [dict(row) for row in [*corrupted[::9], *corrupted[:1] * 12]]
        late_duplicates = [
            {**row, "received_at": row["received_at"] + self._minutes(5, 4000, 45000)}
            for row in corrupted[::7]
        ]
        return self.rng.sample(
            corrupted + duplicates + late_duplicates,
            len(corrupted + duplicates + late_duplicates),
        )

    def _spoil_value(self, column: str, value: object) -> object:
        draw = self.rng.random()
        if column == "received_at" or draw > 0.05:
            return value
        return (
            self.rng.choice([*_EDGE_CASE_STRINGS, value.lower()])
            if isinstance(value, str) and draw > 0.03
            else None
        )

    def _file(self, feed, rows: list[dict]) -> dict:
        header = [
            column for column in [*feed.columns, "remark"] if self.rng.random() > 0.03
        ]
        self.rng.shuffle(header)
        header += self.rng.choice([[], header[:1]])
        lines = [self.rng.choice(["", '"']).join(["", column, ""]) for column in header]
        lines = [",".join(lines)] + [
            self._line(header, row) for row in self.rng.sample(rows, 25)
        ]
        lines += self.rng.sample(["", " ", lines[0], lines[-1] + ",", lines[-1][:9]], 3)
        line_ending = self.rng.choice(["\n", "\r\n"])
        body = (
            self.rng.choice(["", "\ufeff", line_ending])
            + line_ending.join(lines)
            + self.rng.choice(["", line_ending])
        )
        return {"feed": feed.name, "body": body, "received_at": self._moment()}

    def _line(self, header: list[str], row: dict) -> str:
        fields = [str(row.get(column))[:19] for column in header]
        edge_cases = _INVALID_FIELDS + _VALID_FIELDS
        return ",".join(
            self.rng.choice(edge_cases) if self.rng.random() < 0.06 else field
            for field in fields
        )

    def _stations(self) -> list[dict]:
        positions = {
            **_STATION_POSITIONS,
            "S0": _STATION_POSITIONS["S2"],
            "S5": (0.0, 0.0),
            "S6": (None, 1.0),
        }
        stations = [
            {"station_id": station_id, "lat": lat, "lon": lon, "fence_km": 0.9}
            for station_id, (lat, lon) in positions.items()
        ]
        return stations + [
            {**stations[0], "station_id": f"F{km}", "fence_km": km}
            for km in (None, math.nan, math.inf)
        ]

    def _rules(self) -> list[dict]:
        return [
            {
                "rule_id": rule_id,
                "route_type": self.rng.choice([None, None, "Prime", "Night"]),
                "kpi": self.rng.choice(
                    [
                        "otd_pct",
                        "stops_per_hour",
                        "dist_variance_km",
                        "orders",
                        "OTD_PCT",
                        None,
                    ]
                ),
                "comparison": self.rng.choice(
                    ["below", "above", "beyond", "near", None]
                ),
                "threshold": self.rng.choice([0.0, 10.0, 50.0, 100.0, math.nan, None]),
                "severity": self.rng.choice(["WARN", None]),
            }
            for rule_id in range(60)
        ]
