"""DataFrame -> DataFrame operators; chain them with ``DataFrame.transform``."""
