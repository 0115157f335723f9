"""Stored tables of the load jobs, and exports."""

__all__ = []
