"""DataFrame -> DataFrame operators, usable on tables and, where Spark allows, on streams."""
