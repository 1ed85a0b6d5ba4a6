"""Words of letters and digits where only A-Z and ASCII signs are told apart by rule."""

from __future__ import annotations

#: Lower case for A-Z; every other ASCII character that is no letter or digit becomes a space.
_FOLDED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def folded(text: str | None) -> bytes:
    """A text in UTF-8 whose words stand between spaces; characters outside ASCII belong to words as they are."""
    return (text or "").encode().translate(_FOLDED)
