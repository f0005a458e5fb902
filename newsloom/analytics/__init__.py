"""Read-only reports over the service's tables, implemented as DataFrame transformations."""
