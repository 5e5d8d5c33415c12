"""Streaming ingestion and continuously maintained route tables."""

from routepulse.streaming.pipelines import (
    ingest_gps_stream,
    read_ingested_pings,
    read_stream,
    run_scoreboard_stream,
    stream_source_path,
)

__all__ = ["ingest_gps_stream", "read_ingested_pings", "read_stream", "run_scoreboard_stream", "stream_source_path"]
