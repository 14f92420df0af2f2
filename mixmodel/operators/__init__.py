"""DataFrame -> DataFrame operators, keyed by arbitrary segment columns."""
