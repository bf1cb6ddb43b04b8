"""Counts, rankings and checks over line-oriented tagged text dumps, as Spark jobs.

``functions`` builds column expressions, ``sources`` reads and writes tables
and files, ``operators`` holds the DataFrame operators, ``plans`` the count
jobs and named reports, and ``streaming`` the streaming and incremental
forms of the counts.
"""
