"""Whole jobs.  Each takes ``(spark, source_dir)``: a session and the folder of landing tables.

Jobs that publish write into the warehouse named by ``spark.meteovisit.warehouse``
(or the session's ``spark.sql.warehouse.dir``) and return what they published.
"""
