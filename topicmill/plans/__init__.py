"""Multi-job pipelines and checks on their Spark query plans."""
