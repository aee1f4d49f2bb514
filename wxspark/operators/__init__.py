"""DataFrame -> DataFrame operators of the forecast, observation and telemetry jobs."""
