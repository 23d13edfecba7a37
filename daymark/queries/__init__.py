"""Ready-made queries. Each is a function of a session and the folder that holds the tables.

Those that run a job do so on a temporary branch of the warehouse, so the folder is never changed.
Beside each module, ``<module>_sql`` states the same results in DuckDB SQL by simpler and slower
means, and the tests compare the two.
"""
