"""Shared test utilities: synthetic market data and result comparison helpers."""
