"""Structured Streaming jobs.

Events can arrive weeks late and device clocks can be off by years, so these jobs do not set a
watermark, which would drop rows. Late-arriving rows update earlier results instead. Each job stores
its checkpoint and tables in one directory and resumes from it without losing or duplicating rows.
"""
