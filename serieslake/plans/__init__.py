"""Datasets and analyses, each a function of input DataFrames and parameters."""
