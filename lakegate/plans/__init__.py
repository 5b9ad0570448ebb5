"""Named queries and jobs over a lake folder; each takes (spark, paths, parameters)."""
