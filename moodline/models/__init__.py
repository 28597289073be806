"""Sentiment models: feature stages, word vectors and the linear classifiers on top of them."""
