"""Structured Streaming jobs.

Each job takes a lake, resumes from its checkpoint in that lake and returns the queries it started.
``every`` is the trigger interval, such as ``"5 minutes"``. With ``None``, a job processes all
available data and then stops, which suits scheduled runs.
"""
