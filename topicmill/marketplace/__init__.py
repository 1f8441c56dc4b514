"""Marketplace pipelines: products, bans, the catalog, search and recommendations."""
