"""crashlens: Spark analytics over road-collision extracts.

``crashlens.jobs`` runs any query from a dataset folder; ``crashlens.plans``
holds the analyses as functions of DataFrames; ``crashlens.streaming`` the
streaming jobs; ``python -m crashlens`` the command line.
"""
