"""Structured Streaming jobs that keep the log and the reports current."""
