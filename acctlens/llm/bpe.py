"""Fast encoding of single words with a byte-level BPE vocabulary.

Most new words are plain letters with at most one closing sign. Normalising
and splitting leave such a word as it is, so the tokenizer's merges can be
applied to it directly, which takes a quarter of the time. All other words go
through the whole tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable

from tokenizers import Tokenizer

# Byte-level vocabularies write a byte as its Latin-1 character if that is
# printable and no space, and all other bytes as characters from U+0100 on.
_PRINTED = [value for value in range(256) if chr(value).isprintable() and value != 32]
_HIDDEN = sorted(set(range(256)) - set(_PRINTED))
KNOWN_WORDS = 300_000
KNOWN_LENGTH = 40  # longer words hardly come again
BYTE_CHARACTERS = {value: 256 + place for place, value in enumerate(_HIDDEN)}


def word_encoder(tokenizer: Tokenizer, lower: bool) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words, each with or without one leading space, as ``tokenizer`` would.

    ``lower`` tells that the tokenizer lower-cases its text.
    """
    merge = tokenizer.model.tokenize
    space = chr(BYTE_CHARACTERS[32])
    known: dict[str, list[int]] = {}  # words often differ by their closing sign alone

    def merged(part: str) -> list[int]:
        written = (part.replace(" ", space) if part.isascii() else
                   part.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return [token.id for token in merge(written)]

    def plain_parts(word: str) -> tuple[str, ...] | None:
        """The parts that the tokenizer would merge on their own, if that is easy to tell."""
        if not word.isascii() and max(word) >= "\u0300":
            return None  # composing characters may change such a word
        text = word.lower() if lower else word
        letters = text[1:] if text[:1] == " " else text
        if letters.isalpha():
            return (text,)
        if letters[-1:] in (".", ",", "!", "?", ";", ":") and letters[:-1].isalpha():
            return text[:-1], text[-1]
        return None

    def encode(words: list[str]) -> list[list[int]]:
        found: list[list[int]] = []
        rest = []
        if len(known) > KNOWN_WORDS:
            known.clear()
        for i, word in enumerate(words):
            parts = plain_parts(word)
            if parts is None:
                rest.append(i)
                found.append([])
                continue
            ids = known.get(parts[0])
            if ids is None:
                ids = merged(parts[0])
                if len(parts[0]) <= KNOWN_LENGTH:
                    known[parts[0]] = ids
            found.append(ids if len(parts) == 1 else ids + merged(parts[1]))
        whole = tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, whole):
            found[i] = encoding.ids
        return found

    return encode
