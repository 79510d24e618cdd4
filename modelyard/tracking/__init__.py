"""Table-backed tracking of experiments, runs, parameters, metrics and saved models."""
