"""Helpers for locating tokenizer files, loading them for the executors, and regex pre-tokenization."""

import os
from collections.abc import Callable

import regex
from pyspark.sql import SparkSession
from tokenizers import Regex, pre_tokenizers

from wattweave.sources import files

MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the local directory in the TOKENIZER_DIR environment variable."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as text. The contents are serialized with the tasks, so executors need no local copy."""
    spark = SparkSession.active()
    if (files.total_bytes(spark, path) or 0) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return files.read_text(spark, path)


def make_regex_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits a word into matches of ``pattern``. The matches must cover every character.

    ``regex`` is faster, but may support a newer Unicode version than ``tokenizers`` and so recognise more letters.
    Words with characters that Python considers non-printable, which includes recently added ones, therefore fall
    back to the ``tokenizers`` engine.
    """
    fast_split = regex.compile(pattern).findall
    reference_split = pre_tokenizers.Split(Regex(pattern), "isolated").pre_tokenize_str

    def split(word: str) -> list[str]:
        if word.isascii() or word.replace("\n", "").isprintable():
            return fast_split(word)
        return [match for match, _ in reference_split(word)]

    return split
