"""Jobs: each takes a session and the folder of stored tables and returns a DataFrame.

Jobs that write (clean tables, dictionaries, shards, quarantine) write to a
fresh folder under the session's shared checkpoint folder unless a target is
given, and return what they wrote, read back.
"""
