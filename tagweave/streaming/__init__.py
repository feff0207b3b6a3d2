"""Structured Streaming jobs over a live feed of posts.

Each job owns a directory that holds its tables and its streaming checkpoint. When restarted on the
same directory, it resumes without data loss or double counting. No job relies on a watermark, so
results do not depend on arrival order or micro-batch boundaries.
"""
