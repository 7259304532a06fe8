"""Detect a file's Unicode encoding from its bytes and distinguish text from binary content."""

import re

from pyspark.sql import Column

UTF8 = "UTF-8"
BOM = "\ufeff"

# Number of leading bytes used to detect a file's encoding.
HEAD_BYTES = 32

# UTF-16 and UTF-32 files are identified by a leading byte-order mark or, without one, a run of ASCII characters.
_ENCODING_SIGNATURES = {
    "UTF-32LE": rb"\xff\xfe\0\0([\t-~]\0\0\0){2}|([\t-~]\0\0\0){8}",
    "UTF-32BE": rb"\0\0\xfe\xff|(\0\0\0[\t-~]){8}",
    "UTF-16LE": rb"\xff\xfe|([\t-~]\0){16}",
    "UTF-16BE": rb"\xfe\xff|(\0[\t-~]){16}",
}

# Character counts used to classify a file as text or binary. They can be summed across a file's parts.
CHAR_COUNT_COLUMNS = ("n_chars", "n_nul", "n_stray")


def detect_encoding(head: bytes) -> str:
    """Detect a file's encoding from its leading bytes, defaulting to UTF-8."""
    return next(
        (
            encoding
            for encoding, signature in _ENCODING_SIGNATURES.items()
            if re.match(signature, head)
        ),
        UTF8,
    )


def decode(
    content: bytes, encoding: str, is_file_start: bool
) -> tuple[str, dict[str, int]]:
    """Decode a chunk of complete lines and return the text with its ``CHAR_COUNT_COLUMNS`` values.

    A BOM at the start of the file is stripped. Invalid byte sequences become replacement characters and are
    counted in ``n_stray``.
    """
    try:
        text, n_invalid = content.decode(encoding), 0
    except UnicodeDecodeError:
        text = content.decode(encoding, "replace")
        n_invalid = len(text) - len(content.decode(encoding, "ignore"))
    text = text.removeprefix(BOM) if is_file_start else text
    return text, dict(
        zip(CHAR_COUNT_COLUMNS, (len(text), text.count("\0"), n_invalid), strict=True)
    )


def is_text(n_chars: Column, n_nul: Column, n_invalid: Column) -> Column:
    """Return whether a file is readable text. An empty file counts as text.

    A file is not text if it is all NULs, or if it has invalid characters and those plus NULs exceed 10% of it.
    """
    return (n_chars == 0) | (
        (n_nul < n_chars) & ((n_invalid == 0) | ((n_invalid + n_nul) * 10 <= n_chars))
    )
