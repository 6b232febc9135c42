"""DataFrame transformations that the jobs, reports and streams are built from."""
