"""Waybill turns JSON shipment messages into raw, cleansed and curated tables on Apache Spark."""

__version__ = "0.1.0"
