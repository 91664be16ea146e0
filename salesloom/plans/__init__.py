"""Idempotent jobs that write to the warehouse. Rerunning a job does not duplicate data."""
