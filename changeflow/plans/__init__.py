"""Ready-made jobs over the feeds, one function per published result.

Every job takes a session and the folder that holds the tables, reads what
it needs with explicit schemas and returns a DataFrame; nothing is
collected. Parameters have the defaults the jobs are normally run with.
"""
