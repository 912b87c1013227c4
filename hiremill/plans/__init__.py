"""Batch jobs that read crawler data, transform it and save the results."""
