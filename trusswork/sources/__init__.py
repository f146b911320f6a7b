"""Edge readers, result writers and persistent tables on shared storage."""
