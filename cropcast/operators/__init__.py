"""DataFrame -> DataFrame building blocks of the price pipeline."""
