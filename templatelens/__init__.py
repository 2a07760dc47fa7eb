"""Shred data-factory deployment templates and reconcile two warehouses with Spark."""

__version__ = "0.1.0"
