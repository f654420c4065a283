"""Batch jobs that write to the bronze and silver layers and the warehouse."""
