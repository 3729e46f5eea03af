"""Words of a text as bytes, the form in which every operation here counts and compares.

Texts reach Python as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` work on whole
texts in C, touch only ASCII and leave other characters alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
# A-Z in lower case; every ASCII character but letters and digits becomes a space.
_PLAIN = bytes(LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def utf8(column: str) -> Column:
    """The text as bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def portions(texts: pa.Array, size: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts in lists of about ``size`` bytes, so that their words fit into memory together."""
    portion, held = [], 0
    for text in texts:
        portion.append(text.as_py())
        held += len(portion[-1])
        if held >= size:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and characters beyond ASCII."""
    return text.translate(_PLAIN).split()


def blank_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged."""
    return text.split()
