"""DataFrame -> DataFrame building blocks of the ranking jobs."""
