"""DataFrame transformations shared by the jobs, the streams and the reports."""
