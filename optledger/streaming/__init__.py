"""Structured Streaming versions of the batch jobs, for processing rows as soon as they land.

Rows can arrive months late and must not be dropped, so no stream uses an event-time watermark.
Each function returns a `DataStreamWriter`; the caller sets the checkpoint location and trigger.
"""
