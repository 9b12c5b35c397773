"""Jobs: each reads the landed tables under a root folder and returns one result DataFrame."""
