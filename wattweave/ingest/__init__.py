"""Validation and decoding of raw input, shared by batch and streaming jobs."""
