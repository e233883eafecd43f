"""Named jobs over a data folder: the queries users run and the daily upkeep jobs."""
