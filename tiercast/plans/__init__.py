"""Jobs and reports composed from the operators, each runnable on a data folder."""
