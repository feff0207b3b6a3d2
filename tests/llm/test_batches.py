"""Tests for the NumPy representation of text batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagweave.llm.batches import Texts, hash_ranges, iter_text_slices

columns = st.lists(
    st.none() | st.text("aZ@[é \t\n\r\x0b\x0c\x00\x0e", max_size=30), max_size=8
)


@given(columns)
@settings(deadline=None)
def test_words_match_builtin_split(texts):
    words, counts = Texts.of(pa.array(["skipped", *texts])[1:]).lower_ascii().words()
    expected = [(text or "").encode().lower().split() for text in texts]
    assert words.to_arrow().to_pylist() == [
        word for tokens in expected for word in tokens
    ]
    assert counts.tolist() == [len(tokens) for tokens in expected]
    normalized = (
        Texts.of(pa.array(texts, pa.string())).plain_words().to_arrow().to_pylist()
    )
    assert normalized == [
        b"".join(word + b" " for word in tokens) for tokens in expected
    ]


@given(columns)
@settings(deadline=None)
def test_windows_cover_each_byte_once(texts):
    reconstructed = [b""] * len(texts)
    for windows in Texts.of(pa.array(texts, pa.string())).windows(7, at_once=3):
        for data, text_idx, length, num_new_bytes in zip(*vars(windows).values()):
            reconstructed[text_idx] += data[length - num_new_bytes : length].tobytes()
            assert not data[length:].any()
    assert reconstructed == [(text or "").encode() for text in texts]


@given(columns)
@settings(deadline=None)
def test_slices_preserve_all_rows(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        rows["text"].to_pylist() for rows, _ in iter_text_slices([batch], size=10)
    ]
    assert [text for part in slices for text in part] == texts


@given(st.lists(st.text("a\x00", max_size=20), min_size=1))
@settings(deadline=None)
def test_only_equal_ranges_have_equal_hashes(strings):
    texts = Texts.of(pa.array(strings))
    hashes = hash_ranges(texts.data, texts.offsets[:-1], texts.lengths)
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(np.unique(hashes))
