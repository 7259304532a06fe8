"""Load dump files and typed readings into the stored facts, grant histories and dimensions.

Every step is idempotent and the facts don't depend on load order, so any failure can be recovered by rerunning
the load.
"""
