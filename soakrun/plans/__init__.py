"""Runnable jobs: each takes (spark, folder of tables) and returns a DataFrame.

Modules group the jobs by subject; SQL constants beside a job state the same
result in plain SQL over the input tables and serve as its test oracle.
"""
