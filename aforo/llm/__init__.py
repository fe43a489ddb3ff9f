"""Operations for preparing text corpora: language, toxicity and quality
decisions, duplicate removal, personal data, tokenization, packing, sharding
and fingerprints. Each module works on any DataFrame with a text column."""
