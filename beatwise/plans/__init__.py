"""Jobs that compose the operators: the warehouse load, the marts and their reuse."""
