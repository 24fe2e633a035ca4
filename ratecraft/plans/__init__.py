"""Named jobs: each reads a data folder and answers one question with a DataFrame."""
