"""Raw sources, their declared schemas, and the sinks that publish results."""
