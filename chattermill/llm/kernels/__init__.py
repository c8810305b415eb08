"""The NumPy routines that a task applies to one bounded piece of the data."""
