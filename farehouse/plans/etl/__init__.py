"""ETL jobs that transform the two raw feeds into the hand-off file."""
