"""End-to-end jobs. Each writes to the given output directories and overwrites its outputs on rerun."""
