"""Structured Streaming jobs that keep zones and reports up to date.

Bills are restated weeks later, so no job sets a watermark and late data is never dropped. All writes are
idempotent, so replaying a micro-batch after a restart does not double-count.
"""
