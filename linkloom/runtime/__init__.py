"""What every job needs around its DataFrames: a session, file access and scratch tables."""
