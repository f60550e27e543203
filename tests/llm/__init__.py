"""Tests of the language-model operators; every row is made up for its test."""
