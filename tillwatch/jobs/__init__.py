"""Batch jobs that read and write a store. Each is safe to rerun after an interruption."""
