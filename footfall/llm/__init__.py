"""Operators for preparing language-model training data with Spark.

Each module holds one operator: extraction, fingerprints, language, phrases,
suffixes, neighbours, near_duplicates, packing, mixing and sharding.
``queries`` applies each of them to the tables of a landing.
"""
