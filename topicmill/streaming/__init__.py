"""Shared Structured Streaming utilities: checkpoints, triggers and redelivery handling."""
