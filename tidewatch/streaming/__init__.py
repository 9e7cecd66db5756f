"""Structured Streaming jobs: landing, tapping, rule flags, monitoring, detection, retraining."""
