"""Structured Streaming jobs.

No job uses a watermark, so late-arriving articles are never dropped. Results are independent of
micro-batch boundaries, and every job resumes from its checkpoint after a restart.
"""
