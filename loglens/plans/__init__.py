"""Jobs: each reads the tables of a log warehouse folder and returns a DataFrame."""
