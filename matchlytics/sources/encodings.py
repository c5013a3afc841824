"""Decode lines read from external files.

Only encodings that represent a line feed as the single byte 0x0A are supported, because files are
split into lines before decoding.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"

_ASCII = "".join(map(chr, range(128)))
_UPPER_HALF = "".join(map(chr, range(128, 256)))
_REPLACEMENT_CHAR = "\ufffd"
# This byte never appears in valid UTF-8.
_INVALID_UTF_8_BYTE = b"\xff"


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode raw bytes as UTF-8 or a single-byte encoding such as ``cp1252``.

    Decoding is strict: a byte undefined in ``encoding`` makes the result fail ``is_valid_utf8``.
    """
    try:
        # Unlike codecs.lookup, this also rejects non-text codecs such as hex.
        "".encode(encoding)
    except LookupError:
        raise ValueError(f"There is no text encoding {encoding}") from None
    codec = codecs.lookup(encoding)
    if codec.name in (UTF_8, "utf-8-sig"):
        return raw
    charmap = [
        codec.incrementaldecoder("replace").decode(bytes([byte])) for byte in range(256)
    ]
    if charmap[:128] != list(_ASCII) or not all(charmap):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )

    # Latin-1 maps each byte to the code point with the same value.
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    text = F.translate(latin1_text, _UPPER_HALF, "".join(charmap[128:]))
    return F.replace(
        text, F.lit(_REPLACEMENT_CHAR), F.lit(_INVALID_UTF_8_BYTE).cast("string")
    )
