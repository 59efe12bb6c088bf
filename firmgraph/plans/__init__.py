"""End-to-end phases. Each takes DataFrames and returns a ``PhaseResult``:
the query rows, the next versions of the tables it changes, side tables
(rejects, failures) and counters as a one-row DataFrame."""
