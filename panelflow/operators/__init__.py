"""Analytic operators: pure DataFrame -> DataFrame functions over landed records and star tables."""
