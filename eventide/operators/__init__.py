"""DataFrame-to-DataFrame operators: ordered building blocks, running values, windows,
lateness, alerts, joins and event-sequence patterns."""
