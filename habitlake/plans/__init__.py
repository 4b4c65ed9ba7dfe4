"""One function per job, taking a session and the folder of input tables and returning a DataFrame."""
