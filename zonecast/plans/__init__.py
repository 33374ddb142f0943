"""Named analytics jobs built from the operators, each reading the tables of a folder."""
