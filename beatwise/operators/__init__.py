"""DataFrame-to-DataFrame operators of the warehouse and its marts."""
