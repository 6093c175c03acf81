"""Named end-to-end jobs over a folder of tables, and their reference SQL."""
