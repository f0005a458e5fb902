"""Connectors for external I/O: tables, topics, feed servers, endpoints and models."""
