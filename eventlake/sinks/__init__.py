"""Writers of the event lake. Each writes whole partitions so that a rerun replaces, never duplicates."""
