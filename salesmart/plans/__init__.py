"""The jobs. Each query is a function of a session and a location that returns a DataFrame."""
