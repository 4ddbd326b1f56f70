"""The data structures that a task applies to its own bounded share of the rows."""
