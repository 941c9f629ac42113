"""End-to-end jobs over a folder of flow tables; each takes (spark, folder) and returns a DataFrame."""
