"""Structured Streaming jobs that keep tables current as files, rows and edits arrive; see `feeds.StreamingJob`."""
