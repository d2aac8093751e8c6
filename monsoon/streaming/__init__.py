"""Structured Streaming jobs over a landing folder of raw files.

Files are picked up in arrival (modification-time) order. Progress and aggregate state live
in a checkpoint folder, so a stopped job resumes where it stopped, and every sink is either
exactly-once (the file sink's commit log) or a table of appended changes that a repeated batch
leaves as it was. No reading is dropped for lateness: aggregates keep state per station and
month, a key space bounded by the calendar, so no watermark is needed to bound it.
"""
