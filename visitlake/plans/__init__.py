"""Batch jobs that read inputs, apply the operators, write outputs and report the results."""
