"""Operations for preparing language-model training data: search, archives, cleaning, deduplication, packing."""
