"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive arbitrarily late and must not be dropped, so no watermarks are used. Every job
resumes from its checkpoint, and replaying a micro-batch after a failure is idempotent.
"""
