"""Shared file system utilities: scratch space and atomic writes."""
