"""Table-level jobs composed from the operators: cleaning, star schema, marts, refreshes."""
