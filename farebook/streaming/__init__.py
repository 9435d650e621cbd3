"""Structured Streaming jobs that ingest files from landing directories.

Each job returns a configured ``DataStreamWriter``; :mod:`farebook.streaming.feeds` runs it. No job
sets a watermark: trips can arrive months late, and a single meter with its clock set to 2081 would
advance the watermark past every valid trip.
"""
