"""DataFrame -> DataFrame steps of the case pipeline."""
