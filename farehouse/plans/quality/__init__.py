"""Data quality audits and repairs for trip data, before and after cleaning."""
