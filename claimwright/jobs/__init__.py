"""Batch jobs. Each reads from an input directory, writes under an output directory and is safe to rerun."""
