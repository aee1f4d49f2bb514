"""Structured Streaming jobs: archive folding of export files, telemetry ingestion."""
