"""Jobs that use snapshots to reconstruct the history lost when tables are overwritten."""
