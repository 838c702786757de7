"""Queries as functions of DataFrames: analyses, building blocks, checks, report, record stores."""
