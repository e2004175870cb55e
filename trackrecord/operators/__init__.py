"""DataFrame -> DataFrame building blocks of the film-return jobs."""
