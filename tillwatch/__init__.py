"""Spark jobs that measure ID check compliance on age-restricted sales by shop and cashier."""

from tillwatch.thresholds import Thresholds

__all__ = ["Thresholds"]
