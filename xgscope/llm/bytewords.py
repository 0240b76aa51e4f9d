"""Lower-cased words of UTF-8 texts, by tables of bytes, for texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split at once.
PIECE = 1 << 20


def word_table(digits: bool) -> bytes:
    """What each byte becomes: A-Z turn into a-z, and all ASCII characters but letters, and digits if asked, into spaces."""
    keeps = {c: c for c in (*range(97, 123), *range(128, 256), *(range(48, 58) if digits else ()))}
    return bytes(keeps.get(c, c + 32 if 65 <= c <= 90 else 32) for c in range(256))


def word_lists(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The text's words in order, a list for each megabyte or so; never cuts a word."""
    at = 0
    while len(text) - at > PIECE:
        end = at + PIECE
        while end < len(text) and table[text[end]] != 32:
            end += 1
        yield text[at:end].translate(table).split()
        at = end
    yield text[at:].translate(table).split()
