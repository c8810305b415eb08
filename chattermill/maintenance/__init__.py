"""Batch jobs that repair, rewrite or export the output of the streaming jobs."""
