"""Jobs that modify the store. Loads, merges and deletes are safe to rerun after an interruption."""
