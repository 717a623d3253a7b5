"""Star schema model, build, storage and audit."""
