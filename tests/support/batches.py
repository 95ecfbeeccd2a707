"""Large test articles and a helper for checking the size of batches passed to Python workers."""

from unittest.mock import patch

from sparkrefine.functions import decoding


def make_large_scrapes(spark):
    """Return a DataFrame with 5 MB of synthetic HTML-encoded articles."""
    array_exprs = (
        f"array('x') AS {name}"
        for name in ("capabilities", "lawyer_link", "lawyer_names")
    )
    string_exprs = (
        "'/news/' || id AS url",
        "'News' AS headline",
        "'2024-07-01' AS datepublished",
    )
    body_expr = "'&amp;' || repeat(' word', 10000) AS text"
    return spark.range(0, 100, 1, 1).selectExpr(
        "id AS scrape_id", *string_exprs, body_expr, *array_exprs
    )


def enforce_max_batch_bytes(max_bytes):
    """Return a context manager that makes web text decoding fail on batches larger than ``max_bytes``."""
    decode = decoding._WEB_TEXT

    def decode_with_size_check(texts):
        if texts.nbytes > max_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return decode(texts)

    return patch.object(decoding, "_WEB_TEXT", decode_with_size_check)
