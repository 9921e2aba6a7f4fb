"""Runnable jobs: each takes a session and the folder holding the landed
tables and returns the job's result as a DataFrame."""
