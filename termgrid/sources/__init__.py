"""I/O for typed tables, landing files, text exports, snapshots and scratch storage."""
