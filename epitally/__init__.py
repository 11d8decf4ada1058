"""Spark pipeline that turns a JSON feed of daily case counts into per-state totals and indices."""

__version__ = "0.1.0"
