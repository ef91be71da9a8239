"""Batch jobs that chain operators and write their results to a warehouse.

All jobs are idempotent: they can be interrupted at any point and rerun without duplicating or losing rows.
"""
