"""Operations on text corpora and conversations for training data."""
