"""Operations of a training-data pipeline: sharding, deduplication, scoring, packing."""
