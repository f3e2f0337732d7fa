"""Operators that prepare text corpora for language model training. The rest of Holdfast does not depend on them."""
