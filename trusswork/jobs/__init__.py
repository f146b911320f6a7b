"""File-based batch jobs that can be safely rerun or resumed."""
