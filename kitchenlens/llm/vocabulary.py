"""What byte-level BPE vocabularies share: the split pattern and the printable form of bytes."""

from __future__ import annotations

# Splits a text into the stretches that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_characters() -> str:
    """The character that stands for each byte value in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))
