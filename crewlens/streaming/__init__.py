"""Structured Streaming jobs that keep tables up to date between refreshes.

Each job produces the same final table as its batch counterpart, regardless of arrival order or batch boundaries, and
restarts without data loss or duplicates. Late records are always accepted, so there are no watermarks.
"""
