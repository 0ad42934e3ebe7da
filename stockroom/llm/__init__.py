"""Operations for preparing language-model training data: filtering, near-duplicates, tokens, formats."""
