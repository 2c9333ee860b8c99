"""Batch jobs that read sources, apply operators, write outputs and report results."""
