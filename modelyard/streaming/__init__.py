"""Structured Streaming jobs: online scoring, continuous features, monitoring, retraining."""
