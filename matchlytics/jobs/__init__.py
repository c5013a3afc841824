"""Batch jobs that read stored inputs and write stored outputs."""
