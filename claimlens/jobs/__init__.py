"""Batch jobs. Each reads from a workspace, writes its outputs and is safe to rerun."""
