"""Tables and reports composed from the operators: history, staging, marts."""
