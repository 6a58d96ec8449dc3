"""Batch jobs that run operators and models and write the results to an output directory."""
