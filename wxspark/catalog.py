"""Forecast profiles, metric naming rules and observation QC rules, as data."""

from __future__ import annotations

from dataclasses import dataclass

#: Reduction rules a forecast layer can carry.
RULES = ("min_max", "mean", "total", "snow", "sector_mode", "speed_mode", "snapshot")

#: Days in a forecast table, starting on the run date.
HORIZON_DAYS = 16

#: Half-width in degrees of the request box around a station.
BBOX_HALF_DEGREES = 0.25

#: Divisors turning a daily snow sum (kg/m2) into depth at 5% and 10% density.
SNOW_DENSITY_DIVISORS = {"5%": 50.0, "10%": 100.0}


@dataclass(frozen=True)
class MetricSpec:
    """One metric a layer yields: name suffixes in both styles and how it is computed."""

    id_suffix: str
    description_suffix: str
    kind: str  # min, max, mean, total, depth_5, depth_10, snapshot, sector, speed, raw


@dataclass(frozen=True)
class Profile:
    """One configuration of the forecast table."""

    name: str
    snow: str  # "depth" (two densities) or "total"
    wind: str  # "classified" or "raw"
    snapshot_at: str  # time of day, HH:mm, of the once-a-day layers after the one-day shift
    labels: str  # "id" or "description"

    @property
    def snapshot_minutes(self) -> int:
        hours, minutes = self.snapshot_at.split(":")
        return int(hours) * 60 + int(minutes)

    def metrics(self, rule: str) -> list[MetricSpec]:
        """The metrics a layer with ``rule`` yields under this profile, in position order."""
        if rule == "min_max":
            return [MetricSpec("_min", " Min", "min"), MetricSpec("_max", " Max", "max")]
        if rule == "mean":
            return [MetricSpec("_mean", " Mean", "mean")]
        if rule == "total":
            return [MetricSpec("_total", " Total", "total")]
        if rule == "snow":
            if self.snow == "depth":
                return [MetricSpec("_5%", " 5%", "depth_5"), MetricSpec("_10%", " 10%", "depth_10")]
            return [MetricSpec("_total", " Total", "total")]
        if rule == "sector_mode":
            return [MetricSpec("", "", "sector" if self.wind == "classified" else "raw")]
        if rule == "speed_mode":
            return [MetricSpec("", "", "speed" if self.wind == "classified" else "raw")]
        if rule == "snapshot":
            return [MetricSpec("", "", "snapshot")]
        return []


#: The four forecast profiles: depth (main), described (readable names),
#: totals (snow as a daily total, midnight snapshots) and raw (unclassified wind).
PROFILES: dict[str, Profile] = {
    "depth": Profile("depth", snow="depth", wind="classified", snapshot_at="08:00", labels="id"),
    "described": Profile("described", snow="depth", wind="classified", snapshot_at="08:00", labels="description"),
    "totals": Profile("totals", snow="total", wind="classified", snapshot_at="00:00", labels="id"),
    "raw": Profile("raw", snow="total", wind="raw", snapshot_at="00:00", labels="id"),
}

#: Observation QC: cells below the lower bound or above the upper bound become null.
QC_NULL_RULES: dict[str, tuple[float | None, float | None]] = {
    "temp_max": (-30.0, None),
    "temp_now": (-30.0, None),
    "temp_min": (-30.0, None),
    "new_snow": (0.0, None),
    "precip_new": (0.0, None),
    "wind_speed": (0.0, None),
    "wind_dir": (0.0, None),
    "wind_dir_sd": (0.0, None),
    "snowpack": (0.0, None),
    "wind_max": (0.0, 150.0),
}

#: Observation QC: cells below zero are set to zero instead (missing stays missing).
QC_FLOOR_RULES: dict[str, float] = {"precip_hourly": 0.0}
