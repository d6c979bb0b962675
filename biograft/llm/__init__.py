"""Training data preparation for language models: filtering, deduplication, tokenization, packing and formatting."""

from biograft.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)
