"""Restartable batch jobs that read input directories, run operators and publish the results."""
