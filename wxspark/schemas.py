"""Declared schemas of the input tables and of the written outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FX_LAYERS = _schema(("layer_id", I), ("layer", S), ("description", S), ("unit", S), ("rule", S))
FX_STATIONS = _schema(("name", S), ("x", D), ("y", D), ("wind_in", S), ("wind_out", S))
FX_CAPABILITIES = _schema(("run_id", L), ("fetched_at", TS), ("xml", S))
FX_RESPONSES = _schema(
    ("response_id", L), ("run_id", L), ("station", S), ("layer", S), ("valid_time", TS),
    ("attempt", I), ("status", S), ("http_status", I), ("body", S), ("fetched_at", TS),
)

#: The 28 observation columns in export order, with our snake-case names.
OBS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("station_number", S), ("station_name", S), ("date_text", S), ("time_text", S),
    ("temp_max", D), ("temp_now", D), ("temp_min", D), ("wind_speed", D), ("wind_max", D),
    ("wind_dir", D), ("wind_dir_sd", D), ("snowpack", D), ("new_snow", D),
    ("precip_hourly", D), ("precip_new", D), ("dew_point", D), ("humidity", D),
    ("precip_ratio", D), ("precip_gauge", D), ("pressure", D), ("pavement_1", D),
    ("pavement_2", D), ("alt_pavement_1", D), ("alt_pavement_2", D), ("sub_temp", D),
    ("freeze_1", D), ("freeze_2", D), ("road_status", S),
]
OBS_NAMES = [n for n, _ in OBS_COLUMNS]

#: Header names the station loggers write in their CSV exports, in export order,
#: beside our column names (same order as OBS_COLUMNS).
EXPORT_HEADERS = [
    "X.Station.Number.", "X.Station.Name.", "X.Date.", "X.Time.",
    "X.Max.Air.Temp.", "X.Present.Air.Temp.", "X.Min.Air.Temp.", "X.Wind.Speed.", "X.Maximum.Wind.Speed.",
    "X.Wind.Direction.", "X.SD.Wind.Direction.", "X.Snowpack.Height.", "X.New.Snow.",
    "X.Hourly.Precip.", "X.New.Precip.", "X.Dew.Point.Temp.", "X.Relative.Humidity.",
    "X.Precip.Detector.Ratio.", "X.Precip.Gauge.Total.", "X.Atm..Pressure.", "X.Pavement.Temperature.1.",
    "X.Pavement.Temperature.2.", "X.Alternate.Pavement.Temp.1.", "X.Alternate.Pavement.Temp.2.",
    "X.Sub.Temperature.", "X.Freezing.Point.Temperature.1.", "X.Freezing.Point.Temperature.2.",
    "X.Road.Status.",
]
OBS_KEY = ["station_number", "date_text", "time_text"]
#: The eleven measured fields that go on to analysis.
OBS_MEASURES = [
    "temp_max", "temp_now", "temp_min", "wind_speed", "wind_max", "wind_dir",
    "wind_dir_sd", "snowpack", "new_snow", "precip_hourly", "precip_new",
]

OBS_ARCHIVE = _schema(("arch_line", L), *OBS_COLUMNS)
OBS_DROPS = _schema(("drop_file", S), ("line_no", I), *OBS_COLUMNS)
OBS_REGISTRY = _schema(
    ("station_number", S), ("name", S), ("has_temp", B), ("has_precip", B), ("has_wind", B), ("has_hs", B),
)

TEL_STATIONS = _schema(("station_id", S), ("label", S), ("active", B))
TEL_POLLS = _schema(
    ("poll_id", L), ("station_id", S), ("polled_at", TS), ("start_date", S), ("end_date", S),
    ("status_code", I), ("body", S),
)

TABLES: dict[str, T.StructType] = {
    "fx_layers": FX_LAYERS,
    "fx_stations": FX_STATIONS,
    "fx_capabilities": FX_CAPABILITIES,
    "fx_responses": FX_RESPONSES,
    "obs_archive": OBS_ARCHIVE,
    "obs_drops": OBS_DROPS,
    "obs_registry": OBS_REGISTRY,
    "tel_stations": TEL_STATIONS,
    "tel_polls": TEL_POLLS,
}
