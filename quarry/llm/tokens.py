"""Token ids of whole texts from a public tokenizer file that drops white space.

Such a tokenizer treats every run of characters between white space on its
own, so ids are looked up per run and encoded once per task. What is kept is
emptied when full; memory stays bounded whatever the vocabulary of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from tokenizers import AddedToken, Tokenizer

CACHED_RUNS = 200_000
#: Characters of text whose new runs are encoded together.
CHARACTERS_AT_ONCE = 1 << 20
#: The file in the tokenizer folder that the document queries use.
WORD_TOKENIZER = "word_bpe_49k.json"

_RUNS = re.compile(r"[^\S\x1c-\x1f]+")


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def batch_encoder(definition: str) -> Callable[[Iterable[str | None]], list[bytes]]:
    """The encoder for a tokenizer file's content: texts to their ids as little-endian unsigned 32-bit numbers.

    It keeps the runs that it has met; a task makes its own, so that they go with it.
    """
    tokenizer = _tokenizer(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    named = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    # No run holds a space. As a token of its own it parts the ids of joined runs, so no places in the text are needed.
    parted = Tokenizer(tokenizer.model)
    parted.pre_tokenizer = tokenizer.pre_tokenizer
    parted.add_special_tokens([AddedToken(" ", normalized=False)])
    space = parted.token_to_id(" ")
    known: dict[str, bytes] = {}

    def learn(runs: list[str]) -> dict[str, bytes]:
        joined = " ".join(runs)
        normal = normalize(joined)
        if any(name in text for name in named for text in (joined, normal)):
            # The file's named tokens, such as an end of text, are looked for before a run is normalised.
            return {run: np.array(tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes() for run in runs}
        ids = np.array(parted.encode_batch_fast([normal], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(ids == space)).tolist()
        data = ids.tobytes()
        return {run: data[low:high] for run, low, high in zip(runs, [0, *[end + 4 for end in ends]], [*ends, len(data)], strict=True)}

    def encode(texts: Iterable[str | None]) -> list[bytes]:
        out: list[bytes] = []
        waiting: list[list[str]] = []
        new: set[str] = set()
        size = 0

        def flush() -> None:
            nonlocal size
            if new:
                known.update(learn(list(new)))
            out.extend(b"".join(map(known.__getitem__, runs)) for runs in waiting)
            if len(known) > CACHED_RUNS:
                known.clear()
            waiting.clear()
            new.clear()
            size = 0

        for text in texts:
            # Python counts four separators as white space that tokenizers keep.
            rare = text and any(c in text for c in "\x1c\x1d\x1e\x1f")
            runs = [] if not text else list(filter(None, _RUNS.split(text))) if rare else text.split()
            waiting.append(runs)
            new.update(set(runs).difference(known))
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE:
                flush()
        flush()
        return out

    return encode


def text_encoder(definition: str) -> Callable[[str | None], bytes]:
    """The same for single texts."""
    encode = batch_encoder(definition)
    return lambda text: encode([text])[0]


def read_definition(path: str) -> str:
    """A tokenizer file's content, read where the job starts; tasks get it with the function that uses it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
