"""Structured Streaming jobs.

Input can arrive arbitrarily late, so these jobs do not use watermarks. Each micro-batch looks up and writes only the
keys it contains, so its cost does not grow with the stream's history.
"""
