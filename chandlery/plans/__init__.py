"""Whole jobs: each function takes a session and the folder of exported tables.

Every job reads whole tables, builds one lazy plan and returns its result as a
DataFrame. Jobs whose result feeds a dashboard or a later job also publish it
(see ``chandlery.sources.publish``) when the session names a shared folder.
SQL files beside the modules state the same results for DuckDB and serve as
test oracles.
"""
