"""DataFrame -> DataFrame operators over typed league tables."""
