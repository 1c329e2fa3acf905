"""Readers of landed payloads and pages, and the layer-table sinks."""
