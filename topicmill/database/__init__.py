"""Publishing relational tables to topics: bulk snapshots and change data capture (CDC)."""
