"""Training-data preparation on Spark: clean, de-duplicate, encode, pack and shard text corpora."""
