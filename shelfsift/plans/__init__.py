"""Batch jobs that chain operators and publish the results to a warehouse.

Every job is idempotent: rerunning it after completion or interruption never duplicates rows.
"""
