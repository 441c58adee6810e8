"""Ready-made jobs for a dispensing business: its feeds, its order table, its reports and their corrections.

Every job is a function of a session and a data folder with the tables that ``tables.SCHEMAS`` describes.
The data folder is only read: a job that changes tables works in a new lake that starts from them.
Beside most modules is one ending in ``_sql``, which states the same results in DuckDB's SQL for the tests.
"""
