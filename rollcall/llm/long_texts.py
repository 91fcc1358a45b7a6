"""Words of texts of any length, a bounded number at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

_BLANK = re.compile(rb"[\t-\r ]")


def word_lists(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in their order, in lists that each come from about ``size`` bytes.

    Words are parted by blanks and the ASCII controls tab to return; none is cut.
    """
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + size)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end
