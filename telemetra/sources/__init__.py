"""Readers for the telemetry tables and log files, and the text sinks."""
