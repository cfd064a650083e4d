"""Scheduled batch jobs. Each reads from a warehouse, writes its outputs and is safe to retry."""
