"""DataFrame transformations shared by reports, models, jobs and streams."""
