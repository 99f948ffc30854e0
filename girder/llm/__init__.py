"""Preparation of language-model training data: identification, cleaning, de-duplication, encoding, sharding.

Every operator takes DataFrames and returns a DataFrame. Jobs of the form
``job(spark, root)`` that run them over a data folder are in ``girder.llm.jobs``.
"""
