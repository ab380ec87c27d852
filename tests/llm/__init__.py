"""Training-data operator tests. Set ``TOKENIZER_DIR`` to the directory of tokenizer files."""
