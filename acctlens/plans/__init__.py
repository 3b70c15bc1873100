"""Jobs that read the tables of a folder and run the operators."""
