"""Test that workers decode batches in chunks, so peak memory does not scale with batch size."""

import tracemalloc

import pyarrow as pa

from sparkrefine.functions.decoding import _WEB_TEXT, _decoder


def assert_decode_memory_bounded(decode, encoded, decoded, n_texts, lead=()):
    """Check decoded output and peak memory on synthetic texts. Each has a unique prefix, and every seventh is null."""
    texts, expected = (
        [f"{n} {text}" if n % 7 else None for n in range(n_texts)]
        for text in (encoded, decoded)
    )
    batch = pa.array([*lead, *texts])[len(lead) :]
    decode(batch[:0])
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = decode(batch), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == expected
    assert peak_bytes < batch.nbytes / 2


def test_decodes_long_articles_in_chunks():
    filler = "📌 " + "word " * 4000
    assert_decode_memory_bounded(
        _WEB_TEXT, f"{filler}&amp;amp; %41", f"{filler}& A", 300
    )


def test_normalizes_prose_in_chunks():
    filler = "word " * 200
    assert_decode_memory_bounded(
        _decoder("NFKC"), f"{filler}ﬁrm &amp; ’", f"{filler}firm & ’", 5000
    )


def test_normalizes_large_batch_of_names_in_chunks():
    assert_decode_memory_bounded(
        _decoder("NFD"), "Zélia O’Vorn-Kel", "Zélia O’Vorn-Kel", 150_000
    )


def test_decodes_sliced_array_with_nonzero_offset():
    filler = "word " * 200
    assert_decode_memory_bounded(
        _WEB_TEXT, f"{filler}%C3%A9", f"{filler}é", 5000, lead=["&amp;", None]
    )
