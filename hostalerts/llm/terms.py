"""Terms of a text: longest runs of chosen characters, A to Z in lower case."""

from __future__ import annotations

import string

#: All bytes of characters outside ASCII belong to terms, as do letters.
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
LETTERS_AND_DIGITS = LETTERS + string.digits.encode()


def term_table(kept: bytes) -> bytes:
    """For ``bytes.translate``: lowers A to Z and blanks all that ``kept`` lacks.  On the
    UTF-8 form of a text, ``split`` then gives its terms."""
    return bytes(b + 32 if 65 <= b <= 90 else b if b in kept else 32 for b in range(256))
