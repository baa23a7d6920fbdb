"""Named jobs over the project tables, each a function of (spark, folder)."""
