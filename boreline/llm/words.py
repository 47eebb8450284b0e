"""The words of a text, for matching and counting."""

from __future__ import annotations

# Words are runs of digits, letters and non-ASCII bytes, in lower case; all other bytes become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()
