"""Streaming loads: each landed file processed once, across stops and restarts."""

from kassaflow.streaming.file_ingest import batch_writer, loaded_files, read_target, run_file_stream

__all__ = ["batch_writer", "loaded_files", "read_target", "run_file_stream"]
