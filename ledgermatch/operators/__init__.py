"""Report operators over the transaction log and the settlement table.

Each operator is a pure function of DataFrames (plus keyword parameters) that
returns a lazy DataFrame; nothing is collected to the driver.
"""
