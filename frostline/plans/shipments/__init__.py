"""Shipment-level telemetry analysis: each load's transit conditions and the resulting losses."""
