"""Plans: compositions of operators into the catalogue's jobs and queries."""
