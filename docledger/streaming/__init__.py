"""Structured Streaming versions of the intake, lookup, response and voucher jobs.

Each stream reads its table folder with a declared schema, keeps a
checkpoint, and writes per micro-batch with ``foreachBatch`` into folders
named by batch id (overwritten on replay), so a restarted stream neither
loses nor duplicates rows.
"""
