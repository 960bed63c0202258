"""Batch jobs: each reads input locations and writes to an output folder."""
