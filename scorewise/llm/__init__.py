"""Operators that prepare text corpora for language-model training."""

from scorewise.session import ship_package as ship_package
