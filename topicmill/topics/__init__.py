"""Transport, validation and archiving of raw topic records."""
