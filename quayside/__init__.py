"""Quayside: a procurement event lake and shipment-delay prediction on Apache Spark."""

__version__ = "0.1.0"
