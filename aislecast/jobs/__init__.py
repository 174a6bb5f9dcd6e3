"""Batch jobs: each reads its inputs, publishes to a warehouse and reports its row counts."""
