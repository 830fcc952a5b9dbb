"""Batch jobs that change the warehouse: set-up, loads, marts, exchange and the month-end close."""
