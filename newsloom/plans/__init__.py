"""Pipeline jobs that compose operators into read, write and reporting steps."""
