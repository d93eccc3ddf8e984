"""DataFrame -> DataFrame building blocks of the migration jobs."""
