"""Operators for decision matrices (choices graded on criteria), applied to any number of matrices at once."""
