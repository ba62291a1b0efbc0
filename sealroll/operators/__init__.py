"""DataFrame -> DataFrame operators: keys, cells, access, reports, changes."""
