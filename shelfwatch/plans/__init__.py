"""Runnable jobs: each reads the tables under a location and returns its result."""
