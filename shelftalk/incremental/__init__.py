"""Tables maintained incrementally from a change feed of new and updated reviews."""
