"""DataFrame-to-DataFrame transformations. They write no data and never depend on the current time."""
