"""Jobs over the flight-leg tables: each takes a session and the folder of the tables."""
