"""Operations of a training-data pipeline: scoring, deduplication, search, mixing, sharding."""
