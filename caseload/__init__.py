"""Incremental loading, modelling and validation of service-request feeds on Apache Spark."""
