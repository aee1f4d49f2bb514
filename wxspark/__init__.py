"""wxspark: mountain-weather data preparation as Spark DataFrame jobs.

Three families of jobs share this package:

* forecast: settle point-forecast responses, reduce them to daily metrics and
  lay them out as 16-day station tables (``wxspark.operators.forecast``);
* observations: merge, deduplicate, quality-check, label and summarise station
  observation exports (``wxspark.operators.observations``);
* telemetry: decode polled station telemetry into records and errors, in batch
  or as a stream (``wxspark.operators.telemetry``).

Every operator takes and returns DataFrames; station, layer and run are
columns, never loop variables.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
