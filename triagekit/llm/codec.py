"""Exact tokenizer ids for whole texts, with repeated words encoded once.

Both supported vocabularies split a text before every run of white space that
follows a visible character, and no token crosses such a split.  The ids of a
text are therefore the ids of its white-space chunks, one after another, and a
chunk seen before needs no second encoding.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache

#: Bytes of distinct chunks and their ids remembered per task, each with so many
#: for its objects; beyond it the memory starts afresh.
MEMORY_BYTES, CHUNK_BYTES = 100_000_000, 200

#: White space outside ASCII: a text that holds any is encoded in one call
#: where white space itself makes tokens.
WIDE_SPACE = re.compile("[%s]" % "".join(map(chr, (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))
SPACED_CHUNK = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


class ChunkEncoder(dict):
    """Little-endian 32-bit ids of texts; maps each chunk met to its ids.

    ``keep_spaces`` is true for vocabularies in which white space makes tokens.
    """

    def __init__(self, path: str, keep_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep_spaces = keep_spaces
        self.held = 0

    def plain(self, text: str) -> list[int]:
        """Ids of ``text`` from one call of the library."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def chunks(self, text: str) -> list[bytes]:
        """The pieces of ``text`` whose ids can be joined, all of them in memory."""
        data = text.encode()
        if not self.keep_spaces:
            parts = data.split()
        elif not text.isascii() and WIDE_SPACE.search(text):
            parts = [data]
        else:
            parts = SPACED_CHUNK.findall(data)
        if self.held > MEMORY_BYTES:
            self.clear()
            self.held = 0
        new = [p for p in set(parts) if p not in self]
        if new:
            found = self.tokenizer.encode_batch_fast([p.decode() for p in new],
                                                     add_special_tokens=False)
            for part, e in zip(new, found):
                ids = e.ids
                self[part] = b"".join([i.to_bytes(4, "little") for i in ids])
                self.held += CHUNK_BYTES + len(part) + 4 * len(ids)
        return parts

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.chunks(text)))

    @cached_property
    def characters(self) -> CharacterCounts:
        return CharacterCounts(self.tokenizer)


class CharacterCounts:
    """Token counts at every character of a text, for a vocabulary with word ends.

    In byte-pair encoding every neighbouring pair of tokens decides whether a
    sequence is the encoding of its text.  The last token of a prefix is thus
    the one that goes with the last token of the prefix before it, and each
    count is an earlier count plus one.
    """

    END = "</w>"

    def __init__(self, tokenizer):
        from tokenizers.models import BPE
        self.tokenizer = tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.ending, self.open = tokenizer.model, BPE(self.vocabulary, [tuple(m) for m in model["merges"]])
        names = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile("|".join(names) or "(?!)")
        self.follows = lru_cache(1 << 18)(self._follows)
        self.normal = lru_cache(1 << 16)(tokenizer.normalizer.normalize_str)

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _follows(self, left: str, right: str, end: str) -> bool:
        """Whether ``right`` is a token that can stand after the token ``left``."""
        if right + end not in self.vocabulary:
            return False
        found = (self.ending if end else self.open).tokenize(left + right)
        return [t.value for t in found] == [x for x in (left, right + end) if x != ""]

    def _run(self, run: str, widths: list[int], most: float) -> list[int]:
        """Counts at the characters of one run, which have so many bytes each.

        Stops where neither this prefix nor a longer one has ``most`` tokens or fewer.
        """
        last, counts, out, stop = [""], [0], [], 0

        def start(end: str) -> int:
            return next(i for i in range(max(0, stop - self.longest), stop)
                        if run[i:stop] + end in self.vocabulary and self.follows(last[i], run[i:stop], end))

        for width in widths:
            for _ in range(width):
                stop += 1
                i = start("")
                last.append(run[i:stop])
                counts.append(counts[i] + 1)
            out.append(counts[start(self.END)] + 1)
            if out[-1] > most and min(counts[-self.longest:]) >= most:
                break
        return out

    def _plain(self, text: str, most: float) -> list[int]:
        """Counts at the characters of a text in which no token is named."""
        if unicodedata.is_normalized("NFC", text):
            units = list(text)
        else:  # marks may change the character before them
            units = []
            for c in text:
                if units and (unicodedata.category(c)[0] == "M" or "\u1160" <= c <= "\u11ff"):
                    units[-1] += c
                else:
                    units.append(c)
        parts = list(map(self.normal, units))
        normal = "".join(parts)
        at, starts = [0], {}
        for run, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            at += at[-1:] * (a + 1 - len(at))
            starts[a] = before = at[-1]
            if run[0] == "'" and run[1:2].isalpha():  # 'll and the like are split when cut
                at += [before + self.count(normal[a:i]) for i in range(a + 1, b + 1)]
            else:
                at += [before + n for n in self._run(run, [len(c.encode()) for c in normal[a:b]], most - before)]
            if len(at) <= b or at[-1] > most:
                break
        else:
            at += at[-1:] * (len(normal) + 1 - len(at))
        out, end, safe = [], 0, (0, 0)
        for unit, part in zip(units, parts):
            first = len(out)
            out += [safe[1] + self.count(text[safe[0]:first + k]) for k in range(1, len(unit))]
            if end in starts:
                safe = first, starts[end]
            end += len(part)
            if end >= len(at):
                break
            out.append(at[end])
        return out

    def __call__(self, text: str, most: float = math.inf) -> list[int]:
        """Count at every character, as far as prefixes can have ``most`` tokens or fewer."""
        out, before, start = [], 0, 0
        for name in [*self.named.finditer(text), None]:
            # a name that is cut short is plain text
            found = self._plain(text[start:name.end() if name else None], most - before)
            plain = (name.start() if name else len(text)) - start
            if not name or len(found) < plain:
                return out + [before + n for n in found]
            whole = before + (found[plain - 1] if plain else 0) + 1
            found += [math.inf] * (name.end() - start - len(found))
            out += [before + n for n in found[:-1]] + [whole]
            before, start = whole, name.end()
        return out


#: How the byte-level vocabulary splits a text before merging.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLOSING_TOKEN = "<|endoftext|>"
#: White space too long for that pattern, which needs a stack as deep as its match.
LONG_SPACE = re.compile(f"[ \t-\r{WIDE_SPACE.pattern[1:-1]}]{{10000,}}")


def rank_encoder(path: str) -> Callable[[str], bytes]:
    """Ids of whole texts for a byte-level vocabulary stored as ranks (``.tiktoken``).

    Gives the ids of the same vocabulary's ``.json`` file several times faster.
    The closing token's name inside a text becomes that token.
    """
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks,
                                special_tokens={CLOSING_TOKEN: len(ranks)})

    def encode(text: str) -> bytes:
        return library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def whole(text: str) -> bytes:
        out, at = [], 0
        for gap in LONG_SPACE.finditer(text):
            # its last character belongs to the word that follows
            end = gap.end() - (gap.end() < len(text) and not text.startswith(CLOSING_TOKEN, gap.end()))
            ids = library._encode_single_piece(text[gap.start():end])
            out += [encode(text[at:gap.start()]), array("I", ids).tobytes()]
            at = end
        return b"".join([*out, encode(text[at:])])

    return whole
