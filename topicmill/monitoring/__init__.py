"""Monitoring: exporting metrics, querying time series, dashboards and alerts."""
