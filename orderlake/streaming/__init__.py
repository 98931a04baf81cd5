"""Structured Streaming jobs: Bronze landing, Silver refining, hourly metrics."""

from orderlake.streaming.landing import land_available, start_landing, start_stream
from orderlake.streaming.metrics import read_hourly_metrics, start_hourly_metrics
from orderlake.streaming.refine import (
    RefineBatchWriter,
    compact_silver,
    read_quarantine,
    read_silver,
    refine,
    start_refine,
)

__all__ = [
    "RefineBatchWriter",
    "compact_silver",
    "land_available",
    "read_hourly_metrics",
    "read_quarantine",
    "read_silver",
    "refine",
    "start_hourly_metrics",
    "start_landing",
    "start_refine",
    "start_stream",
]
