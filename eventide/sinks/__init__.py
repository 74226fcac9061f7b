"""Writers for topics, a search index, a key-value hash and tagged branches.

Each writer takes a payload DataFrame (checked on its own) and a *client
factory*: a picklable callable that opens a client inside each task, so no
connection is created on the driver or shipped with the closure.
"""
