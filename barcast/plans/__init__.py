"""Batch jobs that combine sources, operators, models and sinks under one output directory."""
