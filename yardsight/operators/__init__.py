"""DataFrame -> DataFrame operators over the yard tables."""
