"""bundlelake: FHIR bundle analytics on Spark.

Loads landed FHIR JSON bundle files into a raw table (strictly validated,
rejects recorded), flattens the raw table into a patients model (one row
per patient id) and a conditions model (one row per condition coding),
masks sensitive patient columns by reader role, and reports on the two
models.  Everything is built from Spark DataFrame operations.
"""
