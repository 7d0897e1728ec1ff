"""Reports and streaming tables for monitoring tracked keywords."""
