"""Text normalisation by a compiled character map, with the source of every byte.

A SentencePiece model carries its normalisation rules compiled: a trie over
the byte strings to replace, in one array of 32-bit units, followed by the
replacements. At each position the longest string that the trie holds is
replaced; where it holds none, one character is copied.
"""

from __future__ import annotations

import re
import struct
from itertools import product

import numpy as np

SPACE_MARK = "▁".encode()
_CHARACTER = re.compile(rb"[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]"
                        rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}")
_REPLACEMENT = "�".encode()


class CharacterMap:
    """Longest-prefix replacement; ``compiled`` may be empty, which copies every character."""

    def __init__(self, compiled: bytes = b""):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        # Runs of bytes that no rule can touch are copied whole. A rule may join a letter and a mark after it, so the
        # last byte before a character beyond ASCII doesn't belong to a run.
        touched = {a for a, b in product(range(128), repeat=2) if self._walk(bytes((a, b)), 0)[1]} if self.units else set()
        plain = bytes(b for b in range(128) if b not in touched)
        tail = rb"(?![\x80-\xff])" if self.units else b""
        self.plain = re.compile(b"[" + b"".join(b"\\x%02x" % b for b in plain) + b"]+" + tail) if plain else re.compile(b"(?!)")

    def _walk(self, text: bytes, begin: int) -> tuple[bytes | None, int]:
        """The replacement of the longest string held that starts at ``begin``, and its length; (None, 0) without one.

        A unit holds the byte that leads to it, the offset to its children and a flag for the end of a string; the
        string's child 0 then holds the place of its replacement.
        """
        units, found, length = self.units, None, 0
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for k in range(begin, len(text)):
            node ^= text[k]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != text[k]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found, length = units[node] & 0x7FFFFFFF, k + 1 - begin
        if found is None:
            return None, 0
        return self.replacements[found:self.replacements.index(b"\0", found)], length

    def replace_prefix(self, text: bytes, begin: int) -> tuple[bytes, int]:
        """What stands for the text's next characters, and how many bytes of it that covers."""
        new, length = self._walk(text, begin) if self.units else (None, 0)
        if new is None:
            character = _CHARACTER.match(text, begin)
            new, length = (character[0], len(character[0])) if character else (_REPLACEMENT, 1)
        return new, length

    def normalize(self, text: bytes, add_prefix: bool, trim_spaces: bool) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text`` that it comes from.

        ``add_prefix`` puts a space before a text; ``trim_spaces`` drops outer spaces and all but one of several. The
        mark that stands for a space in pieces becomes a space as well, but only at a text's end is it dropped.
        """
        parts, sources = [], []
        at, after_space = 0, trim_spaces
        while at < len(text):
            run = self.plain.match(text, at)
            if run and not trim_spaces:
                new, length, source, spaced = run[0], len(run[0]), np.arange(at, run.end()), False
            else:
                new, length = self.replace_prefix(text, at)
                if after_space:
                    new = new.lstrip(b" ")
                # A mark in the text itself only begins to count as a space here.
                spaced = trim_spaces and (new.endswith(b" ") or not new and after_space)
                new = new.replace(SPACE_MARK, b" ")
                source = np.full(len(new), at)
            if new:
                if add_prefix:
                    parts.append(b" ")
                    sources.append(np.array([at]))
                    add_prefix = False
                parts.append(new)
                sources.append(source)
            after_space = spaced
            at += length
        normal, source = b"".join(parts), np.concatenate([*sources, [at]]).astype(np.int64)
        if trim_spaces:
            kept = len(normal.rstrip(b" "))
            normal, source = normal[:kept], source[:kept + 1]
        return normal, source
