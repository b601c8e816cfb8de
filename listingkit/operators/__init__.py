"""DataFrame -> DataFrame building blocks of the listing jobs."""
