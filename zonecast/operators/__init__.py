"""DataFrame -> DataFrame operators: versions, spatial join, features, forests."""
