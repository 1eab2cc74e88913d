"""Token ids of whole texts, with a cache of the pieces that tokenizers treat on their own.

Byte-pair tokenizers never merge across white space, and a word followed by
plain punctuation is a unit of its own. Encoding each distinct unit once and
joining the stored ids gives exactly the ids of the whole text, for a fraction
of the work: a corpus repeats most of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import filterfalse

# Unicode white space as tokenizers see it.
BLANKS = "\t-\r \x85\xa0  -     　"
# A word before plain punctuation, else everything up to the next white space, else white space without its last character.
UNIT = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[ \n.,!?|*%$#&]|$)| ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]")
# The same for tokenizers that drop white space.
WORD_UNIT = re.compile(f"[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[ \n.,!?|*%$#&]|$)|[^{BLANKS}]+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job starts so that executors need no file."""
    return tokenizer_model(name, folder).decode()


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """The same for a tokenizer that is stored as a binary model."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Encode texts to little-endian unsigned 32-bit ids, without special tokens.

    ``units`` bounds the cache, which has two generations: when the younger one
    is full it replaces the older one, and units still in use move over. So
    frequent units stay known in a corpus that never stops bringing new ones.
    With ``plain``, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str, units: int = 600_000, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        bare, spaced = self.tokenizer.encode_batch(["a", " \n a "], add_special_tokens=False)
        self.unit = WORD_UNIT if bare.ids == spaced.ids else UNIT
        self.units = units
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """The ids of each text, as bytes; null is the empty text."""
        for text in texts:
            units = self.unit.findall(text or "")
            if new := set(filterfalse(self.known.__contains__, units)):
                if len(self.known) + len(new) > self.units // 2:
                    self.known, self.older, new = {}, self.known, set(units)
                unseen = list(new.difference(self.older))
                self.known.update((unit, self.older[unit]) for unit in new.difference(unseen))
                # The fast variant leaves out character offsets, which nothing here reads.
                for unit, encoding in zip(unseen, self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)):
                    self.known[unit] = array("I", encoding.ids).tobytes()
            yield b"".join(map(self.known.__getitem__, units))


@lru_cache(maxsize=1)
def encoder(definition: str, plain: bool = False) -> Encoder:
    """The encoder of this worker process, which keeps its cache from task to task."""
    return Encoder(definition, plain=plain)


class PieceEncoder:
    """Encode texts with a sentencepiece model, without begin, end or special tokens.

    The library's memory grows with the text it is given. Where no piece of the
    vocabulary has a blank behind another character, a long text is cut before
    such blanks, and the parts give exactly the ids of the whole.
    """

    BLANK = "\u2581"  # how pieces write a blank; texts may hold it too
    CUT = re.compile("(?<=[^ \u2581])[ \u2581](?=.)", re.DOTALL)

    def __init__(self, model: bytes, part: int = 1 << 16):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        parted = self.processor.encode("a a") == 2 * self.processor.encode("a")  # each text gets a blank in front
        self.part = part if parted and not any(self.BLANK in piece.lstrip(self.BLANK) for piece in pieces) else None

    def __call__(self, texts: Iterable[str | None]) -> Iterable[list[int]]:
        """The ids of each text; null is the empty text."""
        for text in texts:
            text = text or ""
            if not self.part or len(text) <= self.part:
                yield self.processor.encode(text, num_threads=1)
                continue
            ids, at = [], 0
            while at < len(text):
                cut = self.CUT.search(text, at + self.part)
                end = cut.start() if cut else len(text)
                ids += self.processor.encode(text[at + (at > 0) : end], num_threads=1)  # the blank at a cut comes back in front
                at = end
            yield ids


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The sentencepiece encoder of this worker process."""
    return PieceEncoder(model)
