"""Jobs: each reads the named tables of a folder and runs one report, extract or load."""
