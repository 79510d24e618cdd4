"""Batch jobs that compose sources, operators and tracking inside a workspace."""
