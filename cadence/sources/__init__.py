"""Reading the input tables and storing results: partitioned tables, shards, exports, listings."""
