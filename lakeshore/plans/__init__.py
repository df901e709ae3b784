"""End-to-end jobs, one module per business domain.

Each job function reads its inputs from a table folder (or takes DataFrames),
does its work with Spark and returns the resulting DataFrame; jobs that own a
sink write it first and return what they stored.
"""
