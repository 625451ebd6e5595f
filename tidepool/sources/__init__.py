"""Readers that turn files and services into DataFrames."""
