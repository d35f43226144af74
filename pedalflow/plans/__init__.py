"""The jobs and queries of the package, grouped by subject.

Each module exposes pure functions from DataFrames to a DataFrame, plus
``run_<name>(spark, root, ...)`` entry points that read the raw tables from an
input folder and, where the job's output is a table, write it under the
session's shared working folder.
"""
