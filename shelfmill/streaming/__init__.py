"""Structured Streaming jobs.

Each job stores its checkpoint alongside its output, so restarting it with the same directory resumes it. No job
uses a watermark, so late data is never dropped.
"""
