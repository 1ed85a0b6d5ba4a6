"""Continuous ingest of landed downloads with Structured Streaming."""

__all__ = []
