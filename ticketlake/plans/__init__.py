"""Query plans: the cleaned table set, reports, analytics and warehouse jobs."""
