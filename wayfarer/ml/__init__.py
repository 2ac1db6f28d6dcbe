"""Features, training sets, cold-start rows and the two MLlib forests."""
