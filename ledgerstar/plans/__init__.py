"""Jobs: each reads the stored tables under a folder and runs one operator
with its documented parameters."""
