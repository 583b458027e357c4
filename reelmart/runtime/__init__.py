"""Runtime utilities for all jobs: session setup, shared storage and scratch space for intermediate results."""
