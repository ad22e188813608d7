"""Derived tables that batch or streaming jobs update incrementally, one batch at a time.

Stores never reprocess earlier input, and updates are idempotent: replaying a batch name is a no-op.
"""
