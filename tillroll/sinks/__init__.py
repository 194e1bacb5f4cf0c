"""Output sinks: stored tables, a relational database and a Redis mirror."""
