"""DataFrame operators: ``DataFrame -> DataFrame`` steps that work on batch and streaming inputs alike."""
