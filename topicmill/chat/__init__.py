"""Sender and recipient statistics computed from chat events stored as JSON lines."""
