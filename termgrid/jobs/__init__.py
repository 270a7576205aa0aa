"""End-to-end batch jobs that run operators and write the resulting tables and files.

Each job takes DataFrames and an output folder, and publishes its named outputs there as a single snapshot (see
`sources.snapshots`). A rerun replaces all outputs atomically, and an interrupted run leaves the previous snapshot
current. Use `python -m termgrid` to run the jobs from the command line.
"""
