"""Structured Streaming: continuous ingestion of landed responses, the
current quote per ticker, and per-batch refresh of all layers."""
