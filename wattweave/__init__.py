"""Ingest, repair and analyse telemetry from electricity meters, smart plugs and solar plants."""
