"""Structured Streaming jobs: continuous landing ingestion and live daily demand."""
