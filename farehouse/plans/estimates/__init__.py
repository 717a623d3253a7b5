"""Approximate queries with bounded error, based on sketches and samples."""
