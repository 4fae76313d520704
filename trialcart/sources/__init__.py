"""Typed scans, the request log, per-route request feeds and sinks."""
