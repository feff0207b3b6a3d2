"""Fixtures for the corpus tests."""

import pytest

from tagweave.llm import crowds, jaccard, neighbours, repeats, rows, search, unigrams


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, monkeypatch):
    """Run a test with the defaults, then with broadcasts disabled and tiny blocks and buckets."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(crowds, "BLOCK_LOAD", 5000)
        monkeypatch.setattr(jaccard, "BLOCK_NODES", 4)
        monkeypatch.setattr(neighbours, "STRETCH_ROWS", 2)
        monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", 40)
        monkeypatch.setattr(rows, "COPIES_PER_TASK", 2)
        monkeypatch.setattr(search, "BLOCK_TERMS", 500)
        monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
        monkeypatch.setattr(unigrams, "COMMON_WORD_BYTES", 400)
