"""Incremental versions of the trip jobs on Structured Streaming."""

from .jobs import (raw_trip_stream, read_clean_table, read_featured_table, read_report,
                   stream_clean_trips, stream_featured_trips, stream_hourly_demand,
                   stream_overall_metrics)

__all__ = [
    "raw_trip_stream", "read_clean_table", "read_featured_table", "read_report",
    "stream_clean_trips", "stream_featured_trips", "stream_hourly_demand",
    "stream_overall_metrics",
]
