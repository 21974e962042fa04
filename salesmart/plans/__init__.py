"""Jobs over a folder of star tables: each takes (spark, folder) and returns a DataFrame."""
