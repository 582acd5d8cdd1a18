"""Jobs: each takes a session and the folder holding the input tables and
returns the result DataFrame (runs also write their outputs)."""
