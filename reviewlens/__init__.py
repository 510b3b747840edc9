"""Game-store review analytics on Spark.

Cleans raw review and catalogue exports into typed, de-duplicated tables and
builds the marts, reports and dashboard tables on top of them. Operators are
lazy ``DataFrame -> DataFrame`` functions made of Spark built-ins.
"""
