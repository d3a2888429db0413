"""Corpus preparation for language-model training: conversion, deduplication, filtering, scoring and packing.

Operators take DataFrames with `doc_id` and `text` columns. Null text is always treated as an empty string.
"""
