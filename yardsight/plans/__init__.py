"""Named report and job plans: each takes (spark, root) and returns a DataFrame."""
