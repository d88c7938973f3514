"""DataFrame transformations used to build the jobs, reports and streams."""
