"""Jobs: whole questions answered from tables (``queries``) or from raw files (the
path-taking jobs in the other modules)."""
